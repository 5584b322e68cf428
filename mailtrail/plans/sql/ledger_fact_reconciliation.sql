WITH runs AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY type, window_from ORDER BY run_id DESC) AS rn
                   FROM run_log
                   WHERE feed = 'activity' AND type IN ('send', 'open', 'click', 'bounce', 'unsubscribe')
                     AND finished_at IS NOT NULL AND window_to = window_from + INTERVAL 1 DAY)
    WHERE rn = 1
),
stats AS (
    SELECT activity_type AS type, CAST(activity_at AS DATE) AS day, count(*) AS total
    FROM @include(dedupe_activity_feed) d GROUP BY 1, 2
)
SELECT r.type, r.window_from AS day, r.run_id, r.total AS ledger_total,
       CAST(coalesce(s.total, 0) AS BIGINT) AS feed_total,
       CAST(r.total - coalesce(s.total, 0) AS BIGINT) AS difference
FROM runs r LEFT JOIN stats s ON s.type = r.type AND s.day = r.window_from
