-- Appointments updated in April 2020 with every customer sharing the booking person.
SELECT s.customer_id, a.appointment_id, a.work_order_id, timezone('UTC', a.updated_at) AS updated_at
FROM shoppers s JOIN appointments a ON a.person_id = s.person_id
WHERE a.updated_at >= TIMESTAMPTZ '2020-04-01 00:00:00+00' AND a.updated_at < TIMESTAMPTZ '2020-05-01 00:00:00+00'
