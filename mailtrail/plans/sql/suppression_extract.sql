SELECT contact_id, reason, coalesce(strftime(since, '%Y-%m-%d %H:%M:%S'), '') AS since
FROM (
WITH f AS (
    SELECT lower(replace(contact_id, '-', '')) AS ck, min(contact_id) AS fid,
           min(sent_at) FILTER (WHERE activity_type = 'unsubscribe') AS unsub_at,
           min(sent_at) FILTER (WHERE activity_type = 'bounce') AS bounce_at
    FROM @include(accepted_facts) a
    WHERE activity_type IN ('unsubscribe', 'bounce')
    GROUP BY 1
),
s AS (
    SELECT lower(replace(contact_id, '-', '')) AS ck,
           bool_or(status IN ('unsub', 'bounce')) AS by_status,
           bool_or(valid = 'N' OR hard_bounce_count > 0) AS invalid,
           min(CASE WHEN regexp_full_match(lower(replace(contact_id, '-', '')), '[0-9a-f]{32}')
                    THEN substr(lower(replace(contact_id, '-', '')), 1, 8) || '-'
                         || substr(lower(replace(contact_id, '-', '')), 9, 4) || '-'
                         || substr(lower(replace(contact_id, '-', '')), 13, 4) || '-'
                         || substr(lower(replace(contact_id, '-', '')), 17, 4) || '-'
                         || substr(lower(replace(contact_id, '-', '')), 21, 12)
                    ELSE lower(contact_id) END) AS sid
    FROM contacts GROUP BY 1
)
SELECT coalesce(f.fid, s.sid) AS contact_id,
       CASE WHEN f.unsub_at IS NOT NULL THEN 'unsubscribe'
            WHEN f.bounce_at IS NOT NULL THEN 'hard_bounce'
            WHEN s.by_status THEN 'stored_status'
            WHEN s.invalid THEN 'stored_invalid' END AS reason,
       CASE WHEN f.unsub_at IS NOT NULL THEN f.unsub_at ELSE f.bounce_at END AS since
FROM f FULL OUTER JOIN s ON f.ck = s.ck
WHERE f.unsub_at IS NOT NULL OR f.bounce_at IS NOT NULL OR s.by_status OR s.invalid
) s
