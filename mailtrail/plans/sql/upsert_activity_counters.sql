WITH f AS (
    SELECT *, row_number() OVER (PARTITION BY contact_id, message_id, delivery_id
                                 ORDER BY first_landed_at, activity_id) AS pos
    FROM @include(accepted_facts) a
)
SELECT contact_id, message_id, delivery_id,
       arg_min(message_name, pos) FILTER (WHERE pos = 1) AS message_name,
       arg_max(sent_at, pos) AS sent_at,
       CAST(count(*) FILTER (WHERE activity_type = 'open') AS BIGINT) AS opened_count,
       max(CASE WHEN pos = 1 AND activity_type = 'open' THEN sent_at END) AS opened_at_first,
       arg_max(sent_at, pos) FILTER (WHERE activity_type = 'open') AS opened_at_last,
       CAST(count(*) FILTER (WHERE activity_type = 'click') AS BIGINT) AS clicked_count,
       max(CASE WHEN pos = 1 AND activity_type = 'click' THEN sent_at END) AS clicked_at_first,
       arg_max(sent_at, pos) FILTER (WHERE activity_type = 'click') AS clicked_at_last,
       CASE WHEN bool_or(activity_type = 'bounce') THEN 'bounce'
            ELSE max(CASE WHEN pos = 1 THEN activity_type END) END AS activity_type
FROM f
GROUP BY contact_id, message_id, delivery_id
