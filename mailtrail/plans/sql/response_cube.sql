WITH stored_contacts AS (SELECT * FROM contacts)
SELECT campaign_cd, cell_cd, action_type_code, month, count(*) AS responses, count(DISTINCT contact_id) AS contacts
FROM (SELECT *, substr(action_date, 1, 7) AS month
      FROM @include(report_rows, rstart=2024-01-01 00:00:00, rend=2024-04-01 00:00:00) r) r
GROUP BY CUBE (campaign_cd, cell_cd, action_type_code, month)
