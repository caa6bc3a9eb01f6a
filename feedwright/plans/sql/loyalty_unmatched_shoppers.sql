-- Customers whose loyalty number has no LoyaltyID account.
SELECT DISTINCT customer_id, loyalty_nbr FROM shoppers
WHERE loyalty_nbr IS NOT NULL AND loyalty_nbr <> 0
  AND loyalty_nbr NOT IN (SELECT account_id FROM loyalty_accounts WHERE id_type = 'LoyaltyID')
