SELECT feed, type, run_id, window_from, window_to
FROM (SELECT *, row_number() OVER (PARTITION BY type
                                   ORDER BY window_to DESC NULLS LAST, run_id DESC) AS rn
      FROM run_log WHERE export_finished_at IS NOT NULL AND message IS NULL)
WHERE rn = 1
