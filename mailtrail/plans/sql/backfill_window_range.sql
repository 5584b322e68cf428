WITH facts AS (
    SELECT contact_id, activity_type AS type, sent_at AS action_at FROM @include(accepted_facts) f
    WHERE sent_at >= TIMESTAMP '2024-01-01 00:00:00' AND sent_at < TIMESTAMP '2024-04-01 00:00:00'
),
recipients AS (
    SELECT e.*, CAST(e.start AS DATE) AS day
    FROM @include(explode_recipients) e
    WHERE contact_id <> '' AND contact_id IS NOT NULL
      AND start >= TIMESTAMP '2024-01-01 00:00:00' AND start < TIMESTAMP '2024-04-01 00:00:00'
),
per_day AS (
    SELECT delivery_id, contact_id, day, start_last AS start
    FROM (SELECT *,
                 row_number() OVER (PARTITION BY day, delivery_id, contact_id
                                    ORDER BY landed_at, recipient_pos) AS rn,
                 last_value(start) OVER (PARTITION BY day, delivery_id, contact_id
                                         ORDER BY landed_at, recipient_pos
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
                     AS start_last
          FROM recipients)
    WHERE rn = 1
),
forwards AS (
    SELECT contact_id, 'forwardtoafriend' AS type, start AS action_at FROM per_day
),
actions AS (SELECT * FROM facts UNION ALL SELECT * FROM forwards),
pending AS (
    SELECT DISTINCT contact_id FROM actions
    WHERE lower(replace(contact_id, '-', '')) NOT IN (
        SELECT lower(replace(contact_id, '-', '')) FROM contacts WHERE contact_email IS NOT NULL)
),
stored_contacts AS (
    SELECT contact_id, contact_email, campaign_cd, cell_cd, rundate FROM contacts
    UNION ALL
    SELECT p.contact_id,
           CASE WHEN d.contact_id IS NULL THEN 'NOT FOUND' ELSE coalesce(d.email, '') END,
           d.campaign_cd, d.cell_cd, d.rundate
    FROM pending p
    LEFT JOIN @include(directory_attrs) d
      ON lower(replace(d.contact_id, '-', '')) = lower(replace(p.contact_id, '-', ''))
)
SELECT CAST(a.action_at AS DATE) AS day,
       coalesce(c.contact_id, '') AS contact_id,
       coalesce(c.contact_email, '') AS contact_email,
       coalesce(c.campaign_cd, '') AS campaign_cd,
       coalesce(c.cell_cd, '') AS cell_cd,
       coalesce(strftime(c.rundate, '%Y-%m-%d %H:%M:%S'), '') AS rundate,
       CASE a.type WHEN 'send' THEN 'Sent' WHEN 'open' THEN 'Open' WHEN 'click' THEN 'Click'
                   WHEN 'bounce' THEN 'Hard Bounce' WHEN 'unsubscribe' THEN 'Opt Out'
                   WHEN 'forwardtoafriend' THEN 'Forward' END AS action_type_desc,
       CASE a.type WHEN 'send' THEN 'SE' WHEN 'open' THEN 'OP' WHEN 'click' THEN 'CL'
                   WHEN 'bounce' THEN 'HB' WHEN 'unsubscribe' THEN 'OO'
                   WHEN 'forwardtoafriend' THEN 'FR' END AS action_type_code,
       strftime(a.action_at, '%Y-%m-%d %H:%M:%S') AS action_date
FROM actions a
JOIN stored_contacts c
  ON lower(replace(c.contact_id, '-', '')) = lower(replace(a.contact_id, '-', ''))
