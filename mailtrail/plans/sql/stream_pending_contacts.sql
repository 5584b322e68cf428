SELECT contact_id, min(seen_at) AS first_seen_at
FROM (SELECT contact_id, sent_at AS seen_at FROM @include(accepted_facts) f
      UNION ALL
      SELECT contact_id, start FROM @include(delivery_facts, dstart=1900-01-01 00:00:00, dend=2200-01-01 00:00:00) d)
WHERE contact_id IS NOT NULL
  AND lower(replace(contact_id, '-', '')) NOT IN (
      SELECT lower(replace(contact_id, '-', '')) FROM contacts WHERE contact_email IS NOT NULL)
GROUP BY contact_id
