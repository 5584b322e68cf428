SELECT contact_id, 'NOT FOUND' AS contact_email
FROM @include(pending_ids, pstart=2024-02-01 00:00:00, pend=2024-03-01 00:00:00) p
WHERE lower(replace(contact_id, '-', '')) NOT IN (
    SELECT lower(replace(contact_id, '-', '')) FROM contact_directory)
