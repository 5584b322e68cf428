SELECT r.contact_id, c.contact_email, r.message_id, m.message_name, r.sent_at, r.bounced_at,
       r.opened_at, r.opened_count, r.clicked_at, r.clicked_count
FROM (SELECT contact_id, message_id,
             min(CASE WHEN activity_type = 'send' THEN sent_at END) AS sent_at,
             max(CASE WHEN activity_type = 'bounce' THEN sent_at END) AS bounced_at,
             min(CASE WHEN activity_type = 'open' THEN sent_at END) AS opened_at,
             CAST(count(*) FILTER (WHERE activity_type = 'open') AS BIGINT) AS opened_count,
             min(CASE WHEN activity_type = 'click' THEN sent_at END) AS clicked_at,
             CAST(count(*) FILTER (WHERE activity_type = 'click') AS BIGINT) AS clicked_count
      FROM @include(accepted_facts) f GROUP BY contact_id, message_id) r
LEFT JOIN contacts c
  ON lower(replace(c.contact_id, '-', '')) = lower(replace(r.contact_id, '-', ''))
LEFT JOIN messages m ON m.message_id = r.message_id
