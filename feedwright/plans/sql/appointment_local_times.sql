-- Appointment times as America/Phoenix wall time text, '' when missing.
SELECT appointment_id,
       COALESCE(strftime(timezone('America/Phoenix', due_at), '%Y-%m-%d %H:%M:%S'), '') AS due_local,
       COALESCE(strftime(timezone('America/Phoenix', scheduled_start), '%Y-%m-%d %H:%M:%S'), '') AS start_local,
       COALESCE(strftime(timezone('America/Phoenix', created_at), '%Y-%m-%d %H:%M:%S'), '') AS created_local,
       COALESCE(strftime(timezone('America/Phoenix', modified_at), '%Y-%m-%d %H:%M:%S'), '') AS modified_local,
       COALESCE(strftime(timezone('America/Phoenix', updated_at), '%Y-%m-%d %H:%M:%S'), '') AS updated_local
FROM appointments
