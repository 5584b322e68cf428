SELECT CAST(row_number() OVER (ORDER BY window_from, window_to) AS BIGINT) AS position,
       window_from, window_to
FROM (SELECT window_from, window_to FROM run_log
      WHERE window_to IS NOT NULL AND export_started_at IS NULL AND message IS NULL
        AND type IN ('send', 'open', 'click', 'bounce', 'unsubscribe', 'forwardtoafriend')
      GROUP BY 1, 2 HAVING count(DISTINCT type) = 6)
