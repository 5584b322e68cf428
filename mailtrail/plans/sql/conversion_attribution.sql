WITH conversions AS (
    SELECT activity_id, activity_at AS converted_at, message_id,
           CASE WHEN contact_id IN ('', '0') THEN NULL ELSE lower(replace(contact_id, '-', '')) END AS k, contact_id AS raw_id
    FROM (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY landed_at) AS rn FROM activity_feed) a
    WHERE rn = 1 AND activity_type = 'conversion'
),
credited AS (
    SELECT c.*, f.activity_id AS click_id, f.sent_at AS clicked_at, f.message_id AS clicked_message_id, f.message_name AS clicked_message_name,
           row_number() OVER (PARTITION BY c.activity_id ORDER BY f.sent_at DESC NULLS LAST, f.activity_id DESC) AS rn
    FROM conversions c
    LEFT JOIN (SELECT * FROM @include(accepted_facts) f WHERE activity_type = 'click') f
      ON lower(replace(f.contact_id, '-', '')) = c.k AND f.sent_at <= c.converted_at
)
SELECT activity_id,
       CASE WHEN regexp_full_match(k, '[0-9a-f]{32}')
            THEN substr(k, 1, 8) || '-' || substr(k, 9, 4) || '-' || substr(k, 13, 4) || '-' || substr(k, 17, 4) || '-' || substr(k, 21, 12)
            WHEN k IS NOT NULL THEN lower(raw_id) END AS contact_id,
       converted_at, message_id, click_id, clicked_at, clicked_message_id, clicked_message_name,
       CAST(date_diff('second', clicked_at, converted_at) AS BIGINT) AS seconds_to_convert
FROM credited WHERE rn = 1
