-- Customer rows stamped exactly 2020-06-15 02:00:00 UTC.
SELECT * REPLACE (timezone('UTC', updated_at) AS updated_at) FROM shoppers WHERE updated_at = TIMESTAMPTZ '2020-06-15 02:00:00+00'
