-- Changed lines of March 2020 whose business day is older than the 90-day lookback.
SELECT transaction_id, product_id, business_day, timezone('UTC', updated_at) AS updated_at,
       CAST(date_diff('day', business_day, CAST(timezone('UTC', updated_at) AS DATE)) AS INTEGER) AS days_late
FROM till_lines
WHERE updated_at >= TIMESTAMPTZ '2020-03-01 00:00:00+00' AND updated_at < TIMESTAMPTZ '2020-04-01 00:00:00+00'
  AND transaction_id IS NOT NULL
  AND business_day < CAST(DATE '2020-04-01' - INTERVAL 90 DAY AS DATE)
