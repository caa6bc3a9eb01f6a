-- The service booking batch of April 2020.
WITH kept AS (
  SELECT o.* FROM order_lines o
  WHERE o.work_order_id IS NOT NULL AND o.product_id IS NOT NULL AND (
    NOT EXISTS (SELECT 1 FROM order_lines x WHERE x.work_order_id = o.work_order_id AND x.product_id = o.product_id
                AND x.line_id <> o.line_id)
    OR (o.created_at IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM order_lines x WHERE x.work_order_id = o.work_order_id AND x.product_id = o.product_id
          AND x.line_id <> o.line_id AND x.created_at IS NOT NULL AND x.created_at >= o.created_at)))
)
SELECT s.customer_id AS EID, 'PRISM' AS ServicesSourceCD,
       COALESCE(CAST(a.appointment_id AS VARCHAR), '') AS ServicesAppointmentId,
       COALESCE(w.work_order_number, '') AS AppointmentNbr,
       COALESCE(a.appointment_number, '') AS ServicesBookingNbr,
       COALESCE(o.invoice_number, '') AS POSInvoiceId,
       COALESCE(strftime(timezone('America/Phoenix', o.invoice_created_at), '%Y-%m-%d %H:%M:%S'), '') AS InvoiceCreateDttm,
       COALESCE(CAST(o.order_id AS VARCHAR), '') AS ServicesOrderId,
       COALESCE(o.order_number, '') AS WebOrderNbr,
       COALESCE(w.redemption_id, '') AS ServicesRedemptionId,
       COALESCE(CAST(o.store_nbr AS VARCHAR), '') AS StoreNbr,
       COALESCE(strftime(timezone('America/Phoenix', a.due_at), '%Y-%m-%d %H:%M:%S'), '') AS AppointmentDttm,
       COALESCE(a.status, '') AS AppointmentStatus,
       'PSVC_' || a.status AS SourceStatus,
       CASE WHEN upper(a.channel) IN ('STORE', 'IN-STORE') THEN 'IN-STORE'
            WHEN upper(a.channel) IN ('ONLINE', 'ONLINE MOBILE') THEN 'DIGITAL'
            WHEN upper(a.channel) = 'SRC' THEN 'SRC' ELSE 'OTHER' END AS AppointmentChannel,
       COALESCE(o.void_reason, '') AS OrderVoidReason,
       COALESCE(strftime(timezone('America/Phoenix', o.voided_at), '%Y-%m-%d %H:%M:%S'), '') AS OrderVoidDttm,
       'Grooming' AS ServicesCategory,
       COALESCE(CAST(w.pet_id AS VARCHAR), '') AS PetEID,
       COALESCE(CAST(p.sku AS VARCHAR), '') AS SKU,
       p.sku_desc AS SKUDesc,
       CASE WHEN p.class_id IN (812, 813) THEN '1' WHEN p.class_id = 811 THEN '0' ELSE '' END AS PrimaryFlag,
       CASE WHEN upper(a.status) = 'CANCELED' THEN 1 ELSE 0 END AS CancelledFlag,
       CASE WHEN upper(a.status) = 'CANCELED' OR upper(w.cancellation_reason) = 'NO-SHOW' THEN 1 ELSE 0 END AS NoShowFlag,
       '0' AS RebookFlag,
       CASE WHEN floor(epoch(a.scheduled_start)) - floor(epoch(a.created_at)) < 300 THEN 1 ELSE 0 END AS WalkInFlag,
       format('{:,.2f}', round_even(COALESCE(k.total_price, k.quantity * k.unit_price), 2)) AS TotalPrice,
       COALESCE(CAST(k.quantity AS VARCHAR), '') AS Quantity,
       w.staff_first_name || ' ' || w.staff_last_name AS AssignedEmployeeName,
       COALESCE(w.requested_staff, '') AS RequestedEmployeeName,
       COALESCE(strftime(timezone('America/Phoenix', a.created_at), '%Y-%m-%d %H:%M:%S'), '') AS AppointmentCreateDttm,
       COALESCE(strftime(timezone('America/Phoenix', a.modified_at), '%Y-%m-%d %H:%M:%S'), '') AS AppointmentUpdateDttm,
       k.hard_deleted AS HardDeleteFlag,
       '2020-05-01 00:00:00' AS file_dt_tm
FROM shoppers s
JOIN appointments a ON a.person_id = s.person_id
  AND a.updated_at >= TIMESTAMPTZ '2020-04-01 00:00:00+00' AND a.updated_at < TIMESTAMPTZ '2020-05-01 00:00:00+00'
JOIN work_orders w ON w.work_order_id = a.work_order_id
JOIN service_orders o ON o.order_id = w.order_id
JOIN kept k ON k.work_order_id = w.work_order_id
JOIN products p ON p.product_id = k.product_id
WHERE w.pet_id IS NOT NULL
