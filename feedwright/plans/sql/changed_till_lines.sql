-- Till lines updated in [2020-03-01, 2020-04-01) UTC, all columns.
SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at, timezone('UTC', updated_at) AS updated_at) FROM till_lines
WHERE updated_at >= TIMESTAMPTZ '2020-03-01 00:00:00+00' AND updated_at < TIMESTAMPTZ '2020-04-01 00:00:00+00'
