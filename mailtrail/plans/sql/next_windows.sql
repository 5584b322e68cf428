SELECT t.type,
       coalesce(l.window_to, DATE '2024-04-01') AS window_from,
       CAST(coalesce(l.window_to, DATE '2024-04-01') + INTERVAL 7 DAY AS DATE) AS window_to,
       CAST(coalesce(l.window_to, DATE '2024-04-01') + INTERVAL 7 DAY AS DATE) > DATE '2024-04-02'
           AS ends_after_today
FROM (VALUES ('send'), ('open'), ('click'), ('bounce'), ('unsubscribe'), ('forwardtoafriend')) t(type)
LEFT JOIN @include(last_successful_runs) l ON l.type = t.type
