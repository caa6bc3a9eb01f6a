-- The staged extract of the March 2020 window.
SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at, timezone('UTC', updated_at) AS updated_at) FROM till_lines
WHERE updated_at >= TIMESTAMPTZ '2020-03-01 00:00:00+00' AND updated_at < TIMESTAMPTZ '2020-04-01 00:00:00+00'
  AND transaction_id IS NOT NULL
  AND business_day >= CAST(DATE '2020-04-01' - INTERVAL 90 DAY AS DATE)
