SELECT r.run_id, r.feed, r.type, r.window_from, r.window_to, r.last_event_at, r.total, r.message,
       r.started_at, r.modified_at, r.finished_at,
       CASE WHEN w.window_from IS NOT NULL THEN TIMESTAMP '2024-04-02 06:00:00'
            ELSE r.export_started_at END AS export_started_at,
       r.export_finished_at
FROM run_log r
LEFT JOIN @include(exportable_windows) w
  ON w.window_from = r.window_from AND w.window_to = r.window_to
