SELECT coalesce(contact_id, '') AS contact_id, coalesce(contact_email, '') AS contact_email,
       coalesce(campaign_cd, '') AS campaign_cd, coalesce(cell_cd, '') AS cell_cd,
       coalesce(strftime(rundate, '%Y-%m-%d %H:%M:%S'), '') AS rundate,
       'Hard Bounce' AS action_type_desc, 'HB' AS action_type_code,
       coalesce(strftime(hard_bounce_last_date, '%Y-%m-%d %H:%M:%S'), '') AS action_date
FROM contacts WHERE hard_bounce_count > 0
