SELECT contact_id, email, campaign_cd, cell_cd, rundate_text,
       CASE
         WHEN regexp_full_match(rundate_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(rundate_text, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(rundate_text, '\d{4}-\d{2}-\d{2}')
           THEN try_strptime(rundate_text, '%Y-%m-%d')
         WHEN regexp_full_match(rundate_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
           THEN timezone('UTC', try_strptime(rundate_text, '%Y-%m-%dT%H:%M:%S%z'))
         WHEN regexp_full_match(rundate_text, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2} (AM|PM)')
           THEN try_strptime(rundate_text, '%m/%d/%Y %I:%M %p')
       END AS rundate
FROM (
    SELECT contact_id, email,
           coalesce(list_filter(fields, lambda f: f.field_id = '5e0a91c20000000000000000000000a10c01'
                    AND f.content IS NOT NULL AND f.content <> '')[-1].content, '') AS campaign_cd,
           coalesce(list_filter(fields, lambda f: f.field_id = '5e0a91c20000000000000000000000a10c02'
                    AND f.content IS NOT NULL AND f.content <> '')[-1].content, '') AS cell_cd,
           coalesce(list_filter(fields, lambda f: f.field_id = '5e0a91c20000000000000000000000a10c03'
                    AND f.content IS NOT NULL AND f.content <> '')[-1].content, '') AS rundate_text
    FROM contact_directory
)
