-- Line amount as '1,234.50', half-even, NULL stays NULL.
SELECT line_id, format('{:,.2f}', round_even(COALESCE(total_price, quantity * unit_price), 2)) AS price_text
FROM order_lines
