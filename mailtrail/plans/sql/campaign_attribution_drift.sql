SELECT c.contact_id, coalesce(c.campaign_cd, '') AS stored_campaign_cd,
       d.campaign_cd AS directory_campaign_cd, coalesce(c.cell_cd, '') AS stored_cell_cd,
       d.cell_cd AS directory_cell_cd,
       coalesce(c.campaign_cd, '') <> d.campaign_cd AS campaign_changed,
       coalesce(c.cell_cd, '') <> d.cell_cd AS cell_changed
FROM contacts c
JOIN @include(directory_attrs) d
  ON lower(replace(d.contact_id, '-', '')) = lower(replace(c.contact_id, '-', ''))
WHERE coalesce(c.campaign_cd, '') <> d.campaign_cd OR coalesce(c.cell_cd, '') <> d.cell_cd
