SELECT message_id, CAST(sent_at AS DATE) AS day,
       CAST(count(*) FILTER (WHERE activity_type = 'send') AS BIGINT) AS sends,
       CAST(count(*) FILTER (WHERE activity_type = 'open') AS BIGINT) AS opens,
       CAST(count(*) FILTER (WHERE activity_type = 'click') AS BIGINT) AS clicks,
       CAST(count(DISTINCT contact_id) AS BIGINT) AS contacts
FROM @include(accepted_facts) a
GROUP BY 1, 2
