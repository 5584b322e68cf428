SELECT d.contact_id, d.email, d.campaign_cd, d.cell_cd, d.rundate
FROM @include(directory_attrs) d
WHERE lower(replace(d.contact_id, '-', '')) IN (
    SELECT lower(replace(contact_id, '-', ''))
    FROM @include(pending_ids, pstart=2024-02-01 00:00:00, pend=2024-03-01 00:00:00) p)
