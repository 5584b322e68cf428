WITH erased AS (SELECT DISTINCT lower(replace(contact_id, '-', '')) AS id FROM contacts WHERE status = 'unsub'),
stored AS (
    SELECT 'activities' AS table_name, CAST(year(activity_at) AS INTEGER) AS year, CAST(month(activity_at) AS INTEGER) AS month, contact_id
    FROM (SELECT * FROM @include(acceptable_landings) l
          WHERE activity_at >= DATE '2024-01-01' AND activity_at < DATE '2024-05-01'
          QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY landed_at) = 1)
    UNION ALL
    SELECT 'deliveries', year, month, contact_id
    FROM @include(delivery_facts, dstart=2024-01-01 00:00:00, dend=2024-05-01 00:00:00) d
    UNION ALL
    SELECT 'contacts', NULL, NULL, contact_id FROM contacts
)
SELECT table_name, year, month, count(id) AS removed, count(*) - count(id) AS kept
FROM stored LEFT JOIN erased ON id = lower(replace(contact_id, '-', ''))
GROUP BY ALL
