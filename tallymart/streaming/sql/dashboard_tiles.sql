-- uses: recent_messages, recent_errors, recent_registrations, recent_paid_starts
SELECT 'total_messages' AS tile, TIMESTAMP '2026-06-30 13:55:00' AS window_start,
    total_messages AS total
FROM recent_messages
UNION ALL SELECT 'total_error_messages', TIMESTAMP '2026-06-30 13:55:00', * FROM recent_errors
UNION ALL SELECT 'total_users', TIMESTAMP '2026-06-30 13:00:00', * FROM recent_registrations
UNION ALL SELECT 'total_vip_users', TIMESTAMP '2026-06-30 13:00:00', * FROM recent_paid_starts
