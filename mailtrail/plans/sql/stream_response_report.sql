WITH stored_contacts AS (SELECT * FROM contacts)
SELECT * EXCLUDE (action_at)
FROM @include(report_rows, rstart=2000-01-01 00:00:00, rend=2100-01-01 00:00:00) r
