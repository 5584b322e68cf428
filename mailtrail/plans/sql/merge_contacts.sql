SELECT c.contact_id,
       CASE WHEN d.contact_id IS NULL THEN c.contact_email ELSE coalesce(d.email, '') END
           AS contact_email,
       c.campaign_cd, c.cell_cd, c.rundate, c.first_name, c.last_name, c.status, c.msg_pref,
       c.source, c.custom_source, c.created_at, c.soft_bounce_count, c.soft_bounce_last_date,
       c.hard_bounce_count, c.hard_bounce_last_date, c.valid, c.customer_number, c.added_at,
       CASE WHEN d.contact_id IS NULL THEN c.modified_at
            ELSE TIMESTAMP '2024-03-01 02:00:00' END AS modified_at
FROM contacts c
LEFT JOIN @include(directory_attrs) d
  ON lower(replace(d.contact_id, '-', '')) = lower(replace(c.contact_id, '-', ''))
UNION ALL
SELECT d.contact_id, coalesce(d.email, ''), d.campaign_cd, d.cell_cd, d.rundate,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, 0, NULL, 0, NULL, 'Y', NULL,
       TIMESTAMP '2024-03-01 02:00:00', NULL
FROM @include(directory_attrs) d
WHERE lower(replace(d.contact_id, '-', '')) NOT IN (
    SELECT lower(replace(contact_id, '-', '')) FROM contacts)
