SELECT DISTINCT contact_id
FROM (
    SELECT contact_id FROM @include(accepted_facts) f
    WHERE sent_at >= TIMESTAMP '@pstart' AND sent_at < TIMESTAMP '@pend'
    UNION ALL
    SELECT contact_id FROM @include(delivery_facts, dstart=@pstart, dend=@pend) d
)
WHERE contact_id IS NOT NULL
  AND lower(replace(contact_id, '-', '')) NOT IN (
      SELECT lower(replace(contact_id, '-', '')) FROM contacts WHERE contact_email IS NOT NULL)
