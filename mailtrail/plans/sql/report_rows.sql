SELECT coalesce(c.contact_id, '') AS contact_id,
       coalesce(c.contact_email, '') AS contact_email,
       coalesce(c.campaign_cd, '') AS campaign_cd,
       coalesce(c.cell_cd, '') AS cell_cd,
       coalesce(strftime(c.rundate, '%Y-%m-%d %H:%M:%S'), '') AS rundate,
       CASE a.type WHEN 'send' THEN 'Sent' WHEN 'open' THEN 'Open' WHEN 'click' THEN 'Click'
                   WHEN 'bounce' THEN 'Hard Bounce' WHEN 'unsubscribe' THEN 'Opt Out'
                   WHEN 'forwardtoafriend' THEN 'Forward' ELSE '' END AS action_type_desc,
       CASE a.type WHEN 'send' THEN 'SE' WHEN 'open' THEN 'OP' WHEN 'click' THEN 'CL'
                   WHEN 'bounce' THEN 'HB' WHEN 'unsubscribe' THEN 'OO'
                   WHEN 'forwardtoafriend' THEN 'FR' ELSE '' END AS action_type_code,
       coalesce(strftime(a.action_at, '%Y-%m-%d %H:%M:%S'), '') AS action_date,
       a.action_at
FROM (
    SELECT contact_id, activity_type AS type, sent_at AS action_at FROM @include(accepted_facts) f
    WHERE sent_at >= TIMESTAMP '@rstart' AND sent_at < TIMESTAMP '@rend'
    UNION ALL
    SELECT contact_id, 'forwardtoafriend', start FROM @include(delivery_facts, dstart=@rstart, dend=@rend) d
) a
JOIN stored_contacts c
  ON lower(replace(c.contact_id, '-', '')) = lower(replace(a.contact_id, '-', ''))
