WITH bounds AS (
    SELECT request_id,
           CASE WHEN regexp_full_match(window_from, '\d{4}-\d{2}')
                  THEN try_cast(window_from || '-01' AS DATE)
                WHEN regexp_full_match(window_from, '\d{4}-\d{2}-\d{2}')
                  THEN try_cast(window_from AS DATE) END AS s,
           window_to
    FROM run_requests WHERE feed = 'export'
),
ranged AS (
    SELECT request_id, s,
           CASE WHEN window_to IS NULL THEN CAST(date_trunc('month', s) + INTERVAL 1 MONTH AS DATE)
                WHEN regexp_full_match(window_to, '\d{4}-\d{2}')
                  THEN try_cast(window_to || '-01' AS DATE)
                WHEN regexp_full_match(window_to, '\d{4}-\d{2}-\d{2}')
                  THEN try_cast(window_to AS DATE) END AS e
    FROM bounds
)
SELECT request_id, CAST(greatest(m, s) AS DATE) AS slice_start,
       CAST(least(m + INTERVAL 1 MONTH, e) AS DATE) AS slice_end
FROM (SELECT request_id, s, e,
             unnest(generate_series(CAST(date_trunc('month', s) AS TIMESTAMP),
                                    CAST(e - INTERVAL 1 DAY AS TIMESTAMP), INTERVAL 1 MONTH)) AS m
      FROM ranged WHERE s IS NOT NULL AND e IS NOT NULL AND s < e)
