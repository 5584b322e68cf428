WITH stored_contacts AS (
    SELECT contact_id, contact_email, campaign_cd, cell_cd, rundate FROM contacts
    UNION ALL
    SELECT p.contact_id,
           CASE WHEN d.contact_id IS NULL THEN 'NOT FOUND' ELSE coalesce(d.email, '') END,
           d.campaign_cd, d.cell_cd, d.rundate
    FROM @include(pending_ids, pstart=2024-02-14 00:00:00, pend=2024-02-15 00:00:00) p
    LEFT JOIN @include(directory_attrs) d
      ON lower(replace(d.contact_id, '-', '')) = lower(replace(p.contact_id, '-', ''))
)
SELECT * EXCLUDE (action_at)
FROM @include(report_rows, rstart=2024-02-14 00:00:00, rend=2024-02-15 00:00:00) r
