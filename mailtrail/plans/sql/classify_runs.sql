WITH req AS (
    SELECT request_id, type,
           CASE WHEN regexp_full_match(window_from, '\d{4}-\d{2}-\d{2}')
                THEN try_cast(window_from AS DATE) END AS f,
           window_to AS to_text
    FROM run_requests WHERE feed IN ('activity', 'delivery')
),
req2 AS (
    SELECT request_id, type, f AS window_from,
           CASE WHEN to_text IS NULL THEN CAST(f + INTERVAL 7 DAY AS DATE)
                WHEN regexp_full_match(to_text, '\d{4}-\d{2}-\d{2}') THEN try_cast(to_text AS DATE)
           END AS window_to
    FROM req
),
first_run AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY type, window_from ORDER BY run_id) AS rn
                   FROM run_log) WHERE rn = 1
),
j AS (
    SELECT q.*, q.window_from IS NULL OR q.window_to IS NULL AS bad,
           r.run_id, r.window_to AS run_to, r.message, r.finished_at, r.last_event_at,
           coalesce(r.modified_at, r.started_at) AS hb
    FROM req2 q
    LEFT JOIN first_run r ON r.type = q.type AND r.window_from = q.window_from
         AND q.window_from IS NOT NULL AND q.window_to IS NOT NULL
),
labeled AS (
    SELECT *,
           CASE WHEN bad THEN 'invalid'
                WHEN run_id IS NULL AND window_from >= window_to THEN 'invalid'
                WHEN run_id IS NULL THEN 'new'
                WHEN run_to < window_to THEN 'range_conflict'
                WHEN message IS NOT NULL THEN 'failed'
                WHEN finished_at IS NOT NULL THEN 'completed'
                WHEN hb IS NOT NULL AND hb >= TIMESTAMP '2024-04-02 03:00:00' - INTERVAL 7200 SECOND
                  THEN 'running'
                WHEN last_event_at IS NULL THEN 'dead'
                WHEN last_event_at >= CAST(window_to AS TIMESTAMP) THEN 'stale_complete'
                ELSE 'resume' END AS label
    FROM j
)
SELECT request_id, type, window_from, window_to, CASE WHEN NOT bad THEN run_id END AS run_id,
       label, CASE WHEN label = 'resume' THEN last_event_at END AS resume_from
FROM labeled
