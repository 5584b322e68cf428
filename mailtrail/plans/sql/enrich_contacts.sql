SELECT * FROM contacts
UNION ALL
SELECT p.contact_id,
       CASE WHEN d.contact_id IS NULL THEN 'NOT FOUND' ELSE coalesce(d.email, '') END,
       d.campaign_cd, d.cell_cd, d.rundate,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, 0, NULL, 0, NULL, 'Y', NULL,
       TIMESTAMP '2024-03-01 02:00:00', NULL
FROM @include(pending_ids, pstart=2024-02-01 00:00:00, pend=2024-03-01 00:00:00) p
LEFT JOIN @include(directory_attrs) d
  ON lower(replace(d.contact_id, '-', '')) = lower(replace(p.contact_id, '-', ''))
