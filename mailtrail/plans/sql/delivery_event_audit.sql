WITH latest AS (
    SELECT delivery_id, status, type FROM (
        SELECT *, row_number() OVER (PARTITION BY delivery_id
                                     ORDER BY landed_at DESC NULLS LAST, status DESC NULLS LAST, type DESC NULLS LAST) AS rn
        FROM delivery_feed WHERE delivery_id NOT IN ('', '0'))
    WHERE rn = 1
),
counts AS (
    SELECT delivery_id, count(*) FILTER (WHERE activity_type = 'send') AS sends, count(*) AS events
    FROM (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY landed_at) AS rn FROM activity_feed) a
    WHERE rn = 1 AND delivery_id NOT IN ('', '0') GROUP BY delivery_id
)
SELECT coalesce(l.delivery_id, c.delivery_id) AS delivery_id, l.status, l.type, coalesce(c.sends, 0) AS sends, coalesce(c.events, 0) AS events,
       CASE WHEN l.delivery_id IS NULL THEN 'unknown_delivery'
            WHEN l.status IN ('skipped', 'unsent', 'error') AND c.events > 0 THEN 'not_sent'
            WHEN l.status = 'sent' AND l.type <> 'forwardtoafriend' AND coalesce(c.sends, 0) = 0 THEN 'no_sends'
            ELSE 'ok' END AS finding
FROM latest l FULL JOIN counts c ON c.delivery_id = l.delivery_id
