SELECT * FROM activity_feed
WHERE activity_type IN ('send', 'open', 'click', 'bounce', 'unsubscribe')
  AND contact_id NOT IN ('', '0') AND message_id NOT IN ('', '0') AND delivery_id NOT IN ('', '0')
  AND year(activity_at) >= 2000
  AND (activity_type <> 'bounce'
       OR (bounce_type IN ('conn_perm', 'sub_perm', 'content_perm')
           AND lower(replace(contact_id, '-', '')) IN (
               SELECT lower(replace(contact_id, '-', '')) FROM contact_directory
               WHERE email NOT IN ('', '0'))))
