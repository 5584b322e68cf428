SELECT t.type, coalesce(m.last_event_at, TIMESTAMP '2002-01-01 00:00:00') AS last_event_at
FROM (VALUES ('send'), ('open'), ('click'), ('bounce'), ('unsubscribe'), ('forwardtoafriend')) t(type)
LEFT JOIN (SELECT type, arg_max(last_event_at, run_id) AS last_event_at FROM run_log
           WHERE last_event_at IS NOT NULL GROUP BY type) m ON m.type = t.type
