WITH stored_contacts AS (SELECT * FROM contacts)
SELECT DATE '2024-01-20' AS slice_start, * EXCLUDE (action_at)
FROM @include(report_rows, rstart=2024-01-20 00:00:00, rend=2024-02-01 00:00:00) r1
UNION ALL
SELECT DATE '2024-02-01', * EXCLUDE (action_at)
FROM @include(report_rows, rstart=2024-02-01 00:00:00, rend=2024-03-01 00:00:00) r2
UNION ALL
SELECT DATE '2024-03-01', * EXCLUDE (action_at)
FROM @include(report_rows, rstart=2024-03-01 00:00:00, rend=2024-03-10 00:00:00) r3
