SELECT a.activity_id,
       CASE WHEN regexp_full_match(a.ck, '[0-9a-f]{32}')
            THEN substr(a.ck, 1, 8) || '-' || substr(a.ck, 9, 4) || '-' || substr(a.ck, 13, 4)
                 || '-' || substr(a.ck, 17, 4) || '-' || substr(a.ck, 21, 12)
            ELSE lower(a.contact_id) END AS contact_id,
       a.message_id, m.message_name, a.delivery_id,
       CAST(NULL AS VARCHAR) AS delivery_group_id, CAST(NULL AS VARCHAR) AS delivery_group_name,
       a.activity_at AS sent_at,
       CAST(CASE WHEN a.activity_type = 'open' THEN 1 ELSE 0 END AS BIGINT) AS opened_count,
       CASE WHEN a.activity_type = 'open' THEN a.activity_at END AS opened_at_first,
       CASE WHEN a.activity_type = 'open' THEN a.activity_at END AS opened_at_last,
       CAST(CASE WHEN a.activity_type = 'click' THEN 1 ELSE 0 END AS BIGINT) AS clicked_count,
       CASE WHEN a.activity_type = 'click' THEN a.activity_at END AS clicked_at_first,
       CASE WHEN a.activity_type = 'click' THEN a.activity_at END AS clicked_at_last,
       a.activity_type,
       CAST(year(a.activity_at) AS INTEGER) AS year,
       CAST(month(a.activity_at) AS INTEGER) AS month,
       a.landed_at AS first_landed_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY landed_at) AS rn
    FROM (SELECT *, lower(replace(contact_id, '-', '')) AS ck FROM activity_feed
          WHERE activity_type IN ('send', 'open', 'click', 'bounce', 'unsubscribe')) a
    WHERE a.contact_id IS NOT NULL AND a.contact_id NOT IN ('', '0')
      AND a.message_id IS NOT NULL AND a.message_id NOT IN ('', '0')
      AND a.delivery_id IS NOT NULL AND a.delivery_id NOT IN ('', '0')
      AND year(a.activity_at) >= 2000
      AND (a.activity_type <> 'bounce'
           OR (a.bounce_type IN ('conn_perm', 'sub_perm', 'content_perm')
               AND a.ck IN (SELECT lower(replace(contact_id, '-', '')) FROM contact_directory
                            WHERE email IS NOT NULL AND email NOT IN ('', '0'))))
) a
LEFT JOIN messages m ON a.message_id = m.message_id
WHERE a.rn = 1
