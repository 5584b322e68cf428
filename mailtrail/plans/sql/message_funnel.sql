SELECT f.message_id, m.message_name, f.senders, f.openers, f.clickers,
       CASE WHEN f.senders > 0 THEN f.openers / f.senders END AS open_rate,
       CASE WHEN f.openers > 0 THEN f.clickers / f.openers END AS click_to_open
FROM (SELECT message_id,
             CAST(count(DISTINCT contact_id) FILTER (WHERE activity_type = 'send') AS BIGINT) AS senders,
             CAST(count(DISTINCT contact_id) FILTER (WHERE activity_type = 'open') AS BIGINT) AS openers,
             CAST(count(DISTINCT contact_id) FILTER (WHERE activity_type = 'click') AS BIGINT) AS clickers
      FROM @include(accepted_facts) a GROUP BY message_id) f
LEFT JOIN messages m ON m.message_id = f.message_id
