WITH ids AS (
    SELECT 'activity' AS feed, year, month, contact_id FROM @include(accepted_facts) a
    UNION ALL
    SELECT 'delivery', year, month, contact_id
    FROM @include(delivery_facts, dstart=1900-01-01 00:00:00, dend=2200-01-01 00:00:00) d
),
flagged AS (
    SELECT ids.*, contact_id IS NOT NULL AND contact_id <> '' AS with_contact,
           contact_id IS NOT NULL AND contact_id <> ''
           AND lower(replace(contact_id, '-', '')) NOT IN (
               SELECT lower(replace(contact_id, '-', '')) FROM contacts
               WHERE contact_email IS NOT NULL) AS unresolved
    FROM ids
)
SELECT feed, year, month, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(count(*) FILTER (WHERE with_contact) AS BIGINT) AS rows_with_contact,
       CAST(count(*) FILTER (WHERE unresolved) AS BIGINT) AS unresolved_rows,
       CAST(count(DISTINCT contact_id) FILTER (WHERE with_contact) AS BIGINT) AS distinct_contacts,
       CAST(count(DISTINCT contact_id) FILTER (WHERE unresolved) AS BIGINT) AS distinct_unresolved
FROM flagged GROUP BY 1, 2, 3
