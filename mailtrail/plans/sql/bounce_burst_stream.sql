WITH bounces AS (
    SELECT trim(split_part(lower(d.email), '@', -1)) AS domain, a.activity_at
    FROM (SELECT activity_id, min_by(contact_id, landed_at) AS contact_id, min_by(activity_at, landed_at) AS activity_at
          FROM activity_feed WHERE activity_type = 'bounce' GROUP BY activity_id) a
    JOIN contact_directory d ON lower(replace(d.contact_id, '-', '')) = lower(replace(a.contact_id, '-', ''))
    WHERE d.email LIKE '%@%' AND year(a.activity_at) >= 2000
),
counts AS (
    SELECT domain, time_bucket(INTERVAL 15 MINUTE, activity_at) AS quarter, count(*) AS n
    FROM bounces WHERE domain <> '' GROUP BY 1, 2
),
hours AS (
    SELECT domain, quarter - to_minutes(CAST(15 * back AS BIGINT)) AS window_start, sum(n) AS bounces
    FROM counts, (SELECT unnest([0, 1, 2, 3]) AS back) b GROUP BY 1, 2
)
SELECT h.domain, h.window_start, CAST(h.bounces AS BIGINT) AS bounces, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS earlier
FROM hours h
LEFT JOIN counts c ON c.domain = h.domain AND c.quarter < h.window_start AND c.quarter >= h.window_start - INTERVAL 24 HOUR
GROUP BY h.domain, h.window_start, h.bounces
HAVING h.bounces >= 10 AND h.bounces * 24 >= 3 * coalesce(sum(c.n), 0)
