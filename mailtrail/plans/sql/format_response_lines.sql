WITH stored_contacts AS (SELECT * FROM contacts)
SELECT concat_ws('|',
    CASE WHEN contains(contact_id, '|') OR contains(contact_id, '"')
         THEN '"' || replace(contact_id, '"', '""') || '"' ELSE contact_id END,
    CASE WHEN contains(contact_email, '|') OR contains(contact_email, '"')
         THEN '"' || replace(contact_email, '"', '""') || '"' ELSE contact_email END,
    CASE WHEN contains(campaign_cd, '|') OR contains(campaign_cd, '"')
         THEN '"' || replace(campaign_cd, '"', '""') || '"' ELSE campaign_cd END,
    CASE WHEN contains(cell_cd, '|') OR contains(cell_cd, '"')
         THEN '"' || replace(cell_cd, '"', '""') || '"' ELSE cell_cd END,
    rundate, action_type_desc, action_type_code, action_date) AS line
FROM @include(report_rows, rstart=2024-01-15 00:00:00, rend=2024-01-16 00:00:00) r
