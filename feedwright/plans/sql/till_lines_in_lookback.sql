-- Till lines whose business day is on or after 2020-04-01 minus 90 days.
SELECT transaction_id, business_day, product_id, location_id, timezone('UTC', updated_at) AS updated_at FROM till_lines
WHERE business_day >= CAST(DATE '2020-04-01' - INTERVAL 90 DAY AS DATE)
