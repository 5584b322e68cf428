SELECT DISTINCT contact_id FROM @include(accepted_facts) f
WHERE contact_id IS NOT NULL
  AND lower(replace(contact_id, '-', '')) NOT IN (
      SELECT lower(replace(contact_id, '-', '')) FROM contacts WHERE contact_email IS NOT NULL)
