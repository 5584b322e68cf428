WITH stored_contacts AS (SELECT * FROM contacts)
SELECT campaign_cd, cell_cd,
       CAST(count(DISTINCT contact_id) AS BIGINT) AS contacts,
       CAST(count(DISTINCT contact_id) FILTER (WHERE action_type_code = 'SE') AS BIGINT) AS sent,
       CAST(count(DISTINCT contact_id) FILTER (WHERE action_type_code = 'OP') AS BIGINT) AS opened,
       CAST(count(DISTINCT contact_id) FILTER (WHERE action_type_code = 'CL') AS BIGINT) AS clicked,
       CAST(count(DISTINCT contact_id) FILTER (WHERE action_type_code = 'HB') AS BIGINT) AS hard_bounced,
       CAST(count(DISTINCT contact_id) FILTER (WHERE action_type_code = 'OO') AS BIGINT) AS opted_out,
       CAST(count(DISTINCT contact_id) FILTER (WHERE action_type_code = 'FR') AS BIGINT) AS forwarded
FROM @include(report_rows, rstart=2024-01-01 00:00:00, rend=2024-04-01 00:00:00) r
GROUP BY 1, 2
