WITH f AS (
    SELECT lower(replace(contact_id, '-', '')) AS ck,
           count(*) FILTER (WHERE activity_type = 'bounce') AS hard,
           count(*) FILTER (WHERE activity_type = 'unsubscribe') AS unsub
    FROM @include(accepted_facts) a GROUP BY 1
),
s AS (
    SELECT lower(replace(contact_id, '-', '')) AS ck, count(*) AS soft
    FROM @include(dedupe_activity_feed) d
    WHERE activity_type = 'bounce' AND contact_id IS NOT NULL
      AND (bounce_type IS NULL OR bounce_type NOT IN ('conn_perm', 'sub_perm', 'content_perm'))
    GROUP BY 1
),
c AS (
    SELECT lower(replace(contact_id, '-', '')) AS ck,
           CASE WHEN contains(lower(trim(contact_email)), '@')
                THEN split_part(lower(trim(contact_email)), '@', -1) END AS domain
    FROM contacts
)
SELECT c.domain, CAST(count(*) AS BIGINT) AS contacts,
       CAST(sum(coalesce(f.hard, 0)) AS BIGINT) AS hard_bounces,
       CAST(sum(coalesce(s.soft, 0)) AS BIGINT) AS soft_bounces,
       CAST(sum(coalesce(f.unsub, 0)) AS BIGINT) AS opt_outs,
       CAST(count(*) FILTER (WHERE coalesce(f.hard, 0) > 0) AS BIGINT) AS hard_bounced_contacts,
       count(*) FILTER (WHERE coalesce(f.hard, 0) > 0) / count(*) AS hard_bounce_rate
FROM c LEFT JOIN f ON f.ck = c.ck LEFT JOIN s ON s.ck = c.ck
WHERE c.domain IS NOT NULL AND c.domain <> ''
GROUP BY c.domain
