WITH w AS (SELECT DISTINCT window_from, window_to FROM run_log),
wanted AS (
    SELECT w.window_from, w.window_to, t.type
    FROM w, (VALUES ('send'), ('open'), ('click'), ('bounce'), ('unsubscribe'),
                    ('forwardtoafriend')) t(type)
),
missing AS (
    SELECT * FROM wanted x
    WHERE NOT EXISTS (SELECT 1 FROM run_log r
                      WHERE r.window_from IS NOT DISTINCT FROM x.window_from
                        AND r.window_to IS NOT DISTINCT FROM x.window_to AND r.type = x.type)
)
SELECT window_from, window_to, list_sort(list(DISTINCT type)) AS missing
FROM missing GROUP BY window_from, window_to
