WITH lat AS (
    SELECT message_id, date_diff('second', sent_at_first, opened_at_first) AS v
    FROM @include(engagement) e
    WHERE sent_at_first IS NOT NULL AND opened_at_first IS NOT NULL
      AND opened_at_first >= sent_at_first
),
ranked AS (
    SELECT message_id, v, row_number() OVER (PARTITION BY message_id ORDER BY v) AS rk,
           count(*) OVER (PARTITION BY message_id) AS n
    FROM lat
)
SELECT message_id, CAST(max(n) AS BIGINT) AS n,
       CAST(min(v) FILTER (WHERE rk * 2 >= n) AS BIGINT) AS median_s,
       CAST(min(v) FILTER (WHERE rk * 10 >= n * 9) AS BIGINT) AS p90_s
FROM ranked GROUP BY message_id
