SELECT position, contact_id
FROM (SELECT contact_id, CAST(row_number() OVER (ORDER BY contact_id) AS BIGINT) AS position
      FROM (SELECT DISTINCT contact_id FROM @include(accepted_facts) a
            WHERE contact_id IS NOT NULL))
WHERE position > 200 AND position <= 300
