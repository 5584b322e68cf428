WITH events AS (
    SELECT contact_id, sent_at, activity_id, activity_type, message_id,
           lag(sent_at) OVER (PARTITION BY contact_id ORDER BY sent_at, activity_id) AS before
    FROM @include(accepted_facts) f WHERE activity_type IN ('open', 'click')
),
numbered AS (
    SELECT *, sum(CASE WHEN before IS NULL OR sent_at >= before + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY contact_id ORDER BY sent_at, activity_id) AS session
    FROM events
)
SELECT contact_id, min(sent_at) AS started_at, max(sent_at) AS ended_at,
       count(*) FILTER (WHERE activity_type = 'open') AS opens, count(*) FILTER (WHERE activity_type = 'click') AS clicks,
       count(DISTINCT message_id) AS messages
FROM numbered GROUP BY contact_id, session
