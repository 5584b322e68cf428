WITH stored_contacts AS (SELECT * FROM contacts),
rows AS (
    SELECT CAST(greatest(date_trunc('month', action_at), TIMESTAMP '2023-12-20 00:00:00') AS DATE)
               AS slice_start,
           concat_ws('|',
               CASE WHEN contains(contact_id, '|') OR contains(contact_id, '"')
                    THEN '"' || replace(contact_id, '"', '""') || '"' ELSE contact_id END,
               CASE WHEN contains(contact_email, '|') OR contains(contact_email, '"')
                    THEN '"' || replace(contact_email, '"', '""') || '"' ELSE contact_email END,
               CASE WHEN contains(campaign_cd, '|') OR contains(campaign_cd, '"')
                    THEN '"' || replace(campaign_cd, '"', '""') || '"' ELSE campaign_cd END,
               CASE WHEN contains(cell_cd, '|') OR contains(cell_cd, '"')
                    THEN '"' || replace(cell_cd, '"', '""') || '"' ELSE cell_cd END,
               rundate, action_type_desc, action_type_code, action_date) AS line
    FROM (SELECT * FROM @include(report_rows, rstart=2023-12-20 00:00:00, rend=2024-01-01 00:00:00) r1
          UNION ALL
          SELECT * FROM @include(report_rows, rstart=2024-01-01 00:00:00, rend=2024-02-01 00:00:00) r2
          UNION ALL
          SELECT * FROM @include(report_rows, rstart=2024-02-01 00:00:00, rend=2024-02-10 00:00:00) r3) r
)
SELECT slice_start, line FROM rows
UNION ALL
SELECT s, 'contact_id|contact_email|campaign_cd|cell_cd|rundate|action_type_desc|action_type_code|action_date'
FROM (VALUES (DATE '2023-12-20'), (DATE '2024-01-01'), (DATE '2024-02-01')) v(s)
