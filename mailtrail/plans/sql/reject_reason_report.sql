WITH copies AS (SELECT activity_id, count(*) AS n FROM activity_feed GROUP BY 1),
labeled AS (
    SELECT d.*, c.n,
           CASE WHEN d.activity_type NOT IN ('send', 'open', 'click', 'bounce', 'unsubscribe')
                  THEN 'not_ingested'
                WHEN d.contact_id IS NULL OR d.contact_id IN ('', '0') THEN 'no_contact_id'
                WHEN d.message_id IS NULL OR d.message_id IN ('', '0') THEN 'no_message_id'
                WHEN d.delivery_id IS NULL OR d.delivery_id IN ('', '0') THEN 'no_delivery_id'
                WHEN d.activity_type = 'bounce'
                     AND (d.bounce_type IS NULL
                          OR d.bounce_type NOT IN ('conn_perm', 'sub_perm', 'content_perm'))
                  THEN 'soft_bounce'
                WHEN d.activity_type = 'bounce'
                     AND lower(replace(d.contact_id, '-', '')) NOT IN (
                         SELECT lower(replace(contact_id, '-', '')) FROM contact_directory
                         WHERE email IS NOT NULL AND email NOT IN ('', '0'))
                  THEN 'no_email'
                WHEN year(d.activity_at) < 2000 THEN 'before_2000'
                ELSE 'accepted' END AS reason
    FROM @include(dedupe_activity_feed) d JOIN copies c USING (activity_id)
)
SELECT CAST(activity_at AS DATE) AS day, activity_type, reason,
       CAST(count(*) AS BIGINT) AS events, CAST(sum(n) - count(*) AS BIGINT) AS copies
FROM labeled GROUP BY 1, 2, 3
