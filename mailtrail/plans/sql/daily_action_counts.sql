WITH stored_contacts AS (SELECT * FROM contacts)
SELECT CAST(action_at AS DATE) AS day, action_type_code,
       CAST(count(*) AS BIGINT) AS responses, CAST(count(DISTINCT contact_id) AS BIGINT) AS contacts
FROM @include(report_rows, rstart=2024-01-01 00:00:00, rend=2024-04-01 00:00:00) r
GROUP BY 1, 2
