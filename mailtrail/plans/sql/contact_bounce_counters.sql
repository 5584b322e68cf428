WITH b AS (
    SELECT lower(replace(contact_id, '-', '')) AS ck,
           count(*) FILTER (WHERE bounce_type IS NULL
                            OR bounce_type NOT IN ('conn_perm', 'sub_perm', 'content_perm')) AS soft_n,
           max(activity_at) FILTER (WHERE bounce_type IS NULL
                            OR bounce_type NOT IN ('conn_perm', 'sub_perm', 'content_perm')) AS soft_at,
           count(*) FILTER (WHERE bounce_type IN ('conn_perm', 'sub_perm', 'content_perm')) AS hard_n,
           max(activity_at) FILTER (WHERE bounce_type IN ('conn_perm', 'sub_perm', 'content_perm')) AS hard_at
    FROM @include(dedupe_activity_feed) d
    WHERE activity_type = 'bounce' AND contact_id IS NOT NULL AND contact_id <> ''
      AND year(activity_at) >= 2000
    GROUP BY 1
)
SELECT c.contact_id,
       CAST(c.soft_bounce_count + coalesce(b.soft_n, 0) AS BIGINT) AS soft_bounce_count,
       CASE WHEN c.soft_bounce_last_date IS NULL THEN b.soft_at WHEN b.soft_at IS NULL
            THEN c.soft_bounce_last_date ELSE greatest(c.soft_bounce_last_date, b.soft_at) END
           AS soft_bounce_last_date,
       CAST(c.hard_bounce_count + coalesce(b.hard_n, 0) AS BIGINT) AS hard_bounce_count,
       CASE WHEN c.hard_bounce_last_date IS NULL THEN b.hard_at WHEN b.hard_at IS NULL
            THEN c.hard_bounce_last_date ELSE greatest(c.hard_bounce_last_date, b.hard_at) END
           AS hard_bounce_last_date
FROM contacts c LEFT JOIN b ON b.ck = lower(replace(c.contact_id, '-', ''))
