WITH stored_contacts AS (SELECT * FROM contacts)
SELECT * EXCLUDE (action_at)
FROM @include(report_rows, rstart=2024-01-15 00:00:00, rend=2024-01-16 00:00:00) r
WHERE action_type_code <> 'FR'
