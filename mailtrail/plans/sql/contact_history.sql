SELECT activity_id, contact_id, message_id, activity_type, sent_at, campaign_cd, cell_cd, updated_at AS since
FROM (
    SELECT f.activity_id, f.contact_id, f.message_id, f.activity_type, f.sent_at, u.campaign_cd, u.cell_cd, u.updated_at,
           row_number() OVER (PARTITION BY f.activity_id ORDER BY u.updated_at DESC NULLS LAST, u.update_id DESC) AS rn
    FROM @include(accepted_facts) f
    LEFT JOIN contact_updates u
      ON lower(replace(u.contact_id, '-', '')) = lower(replace(f.contact_id, '-', '')) AND u.updated_at <= f.sent_at
) h WHERE rn = 1
