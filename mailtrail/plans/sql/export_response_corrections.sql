WITH reports AS (SELECT unnest(['sent', 'due']) AS report),
actions AS (
    SELECT report, CAST(activity_at AS DATE) AS day, contact_id, activity_type AS type, activity_at AS action_at
    FROM @include(acceptable_landings) l CROSS JOIN reports
    WHERE report = 'due' OR landed_at < CAST(activity_at AS DATE) + INTERVAL 26 HOUR
    QUALIFY row_number() OVER (PARTITION BY report, CAST(activity_at AS DATE), activity_id ORDER BY landed_at) = 1
    UNION ALL
    SELECT report, CAST(start AS DATE), contact_id, 'forwardtoafriend', start
    FROM @include(explode_recipients) r CROSS JOIN reports
    WHERE contact_id <> '' AND (report = 'due' OR landed_at < CAST(start AS DATE) + INTERVAL 26 HOUR)
    QUALIFY row_number() OVER (PARTITION BY report, CAST(start AS DATE), delivery_id, contact_id
                               ORDER BY landed_at DESC, recipient_pos DESC) = 1
),
copies AS (
    SELECT * EXCLUDE (report), count(*) FILTER (report = 'due') - count(*) FILTER (report = 'sent') AS n
    FROM @include(response_texts) t
    WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
    GROUP BY ALL
)
SELECT * EXCLUDE (n), CASE WHEN n > 0 THEN 'add' ELSE 'withdraw' END AS change, CAST(abs(n) AS BIGINT) AS copies
FROM copies WHERE n <> 0
