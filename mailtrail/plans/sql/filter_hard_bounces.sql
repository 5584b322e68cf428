SELECT * FROM activity_feed a
WHERE a.contact_id IS NOT NULL AND a.contact_id NOT IN ('', '0')
  AND a.message_id IS NOT NULL AND a.message_id NOT IN ('', '0')
  AND a.delivery_id IS NOT NULL AND a.delivery_id NOT IN ('', '0')
  AND (a.activity_type <> 'bounce'
       OR (a.bounce_type IN ('conn_perm', 'sub_perm', 'content_perm')
           AND lower(replace(a.contact_id, '-', '')) IN (
               SELECT lower(replace(contact_id, '-', '')) FROM contact_directory
               WHERE email IS NOT NULL AND email NOT IN ('', '0'))))
