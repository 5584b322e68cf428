SELECT contact_id, email, campaign_cd, cell_cd, rundate_text FROM @include(directory_attrs) d
