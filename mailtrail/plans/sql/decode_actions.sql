SELECT type,
       CASE type WHEN 'send' THEN 'SE' WHEN 'open' THEN 'OP' WHEN 'click' THEN 'CL'
                 WHEN 'bounce' THEN 'HB' WHEN 'unsubscribe' THEN 'OO'
                 WHEN 'forwardtoafriend' THEN 'FR' END AS action_type_code,
       CASE type WHEN 'send' THEN 'Sent' WHEN 'open' THEN 'Open' WHEN 'click' THEN 'Click'
                 WHEN 'bounce' THEN 'Hard Bounce' WHEN 'unsubscribe' THEN 'Opt Out'
                 WHEN 'forwardtoafriend' THEN 'Forward' END AS action_type_desc
FROM (SELECT activity_type AS type FROM activity_feed UNION SELECT type FROM delivery_feed)
WHERE type IS NOT NULL
