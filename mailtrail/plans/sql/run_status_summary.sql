SELECT n.feed, g.type, g.window_from, g.runs, g.latest_run_id,
       CASE WHEN n.message IS NOT NULL THEN 'failed'
            WHEN n.finished_at IS NOT NULL THEN 'completed'
            WHEN coalesce(n.modified_at, n.started_at) >= TIMESTAMP '2024-04-02 03:00:00' - INTERVAL 7200 SECOND
              THEN 'running'
            ELSE 'stalled' END AS status,
       n.export_finished_at IS NOT NULL AS exported
FROM (SELECT type, window_from, CAST(count(*) AS BIGINT) AS runs, max(run_id) AS latest_run_id
      FROM run_log GROUP BY 1, 2) g
JOIN run_log n ON n.run_id = g.latest_run_id
