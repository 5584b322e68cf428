SELECT delivery_id, contact_id, start_last AS start, message_id, status, type,
       CAST(year(start_last) AS INTEGER) AS year, CAST(month(start_last) AS INTEGER) AS month
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY delivery_id, contact_id
                              ORDER BY landed_at, recipient_pos) AS rn,
           last_value(start) OVER (PARTITION BY delivery_id, contact_id
                                   ORDER BY landed_at, recipient_pos
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
               AS start_last
    FROM (
        SELECT delivery_id, start, message_id, status, type, landed_at, recipient_pos,
               CASE WHEN regexp_full_match(ck, '[0-9a-f]{32}')
                    THEN substr(ck, 1, 8) || '-' || substr(ck, 9, 4) || '-' || substr(ck, 13, 4)
                         || '-' || substr(ck, 17, 4) || '-' || substr(ck, 21, 12)
                    ELSE lower(rid) END AS contact_id
        FROM (
            SELECT *, r.type AS rtype, r.id AS rid, lower(replace(r.id, '-', '')) AS ck
            FROM (SELECT delivery_id, start, message_id, status, type, landed_at,
                         unnest(recipients) AS r,
                         generate_subscripts(recipients, 1) AS recipient_pos
                  FROM delivery_feed
                  WHERE type = 'forwardtoafriend' AND delivery_id IS NOT NULL
                    AND delivery_id <> ''
                    AND start >= TIMESTAMP '@dstart' AND start < TIMESTAMP '@dend')
        )
        WHERE rtype = 'subscriber' AND rid IS NOT NULL AND rid <> ''
    )
)
WHERE rn = 1
