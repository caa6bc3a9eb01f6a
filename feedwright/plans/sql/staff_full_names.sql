-- First name, a space, last name; NULL when either is NULL.
SELECT work_order_id, staff_first_name || ' ' || staff_last_name AS full_name FROM work_orders
