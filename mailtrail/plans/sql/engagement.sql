SELECT contact_id, message_id, delivery_id,
       min(CASE WHEN activity_type = 'send' THEN sent_at END) AS sent_at_first,
       CAST(count(*) FILTER (WHERE activity_type = 'open') AS BIGINT) AS opened_count,
       min(CASE WHEN activity_type = 'open' THEN sent_at END) AS opened_at_first,
       max(CASE WHEN activity_type = 'open' THEN sent_at END) AS opened_at_last,
       CAST(count(*) FILTER (WHERE activity_type = 'click') AS BIGINT) AS clicked_count,
       min(CASE WHEN activity_type = 'click' THEN sent_at END) AS clicked_at_first,
       max(CASE WHEN activity_type = 'click' THEN sent_at END) AS clicked_at_last,
       max(CASE WHEN activity_type = 'bounce' THEN sent_at END) AS bounced_at_last,
       max(CASE WHEN activity_type = 'unsubscribe' THEN sent_at END) AS unsubscribed_at_last
FROM @include(accepted_facts) f
GROUP BY contact_id, message_id, delivery_id
