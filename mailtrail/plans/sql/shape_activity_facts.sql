SELECT activity_id,
       CASE WHEN regexp_full_match(ck, '[0-9a-f]{32}')
            THEN substr(ck, 1, 8) || '-' || substr(ck, 9, 4) || '-' || substr(ck, 13, 4)
                 || '-' || substr(ck, 17, 4) || '-' || substr(ck, 21, 12)
            ELSE lower(contact_id) END AS contact_id,
       message_id, delivery_id, activity_at AS sent_at,
       CAST(CASE WHEN activity_type = 'open' THEN 1 ELSE 0 END AS BIGINT) AS opened_count,
       CASE WHEN activity_type = 'open' THEN activity_at END AS opened_at_first,
       CASE WHEN activity_type = 'open' THEN activity_at END AS opened_at_last,
       CAST(CASE WHEN activity_type = 'click' THEN 1 ELSE 0 END AS BIGINT) AS clicked_count,
       CASE WHEN activity_type = 'click' THEN activity_at END AS clicked_at_first,
       CASE WHEN activity_type = 'click' THEN activity_at END AS clicked_at_last,
       activity_type
FROM (SELECT *, lower(replace(contact_id, '-', '')) AS ck,
             row_number() OVER (PARTITION BY activity_id ORDER BY landed_at) AS rn
      FROM activity_feed)
WHERE rn = 1 AND activity_type IN ('send', 'open', 'click', 'bounce', 'unsubscribe')
  AND contact_id IS NOT NULL AND contact_id NOT IN ('', '0')
  AND message_id IS NOT NULL AND message_id NOT IN ('', '0')
  AND delivery_id IS NOT NULL AND delivery_id NOT IN ('', '0')
