WITH RECURSIVE records AS (
    SELECT CASE WHEN regexp_full_match(k, '[0-9a-f]{32}')
                THEN substr(k, 1, 8) || '-' || substr(k, 9, 4) || '-' || substr(k, 13, 4) || '-' || substr(k, 17, 4) || '-' || substr(k, 21, 12)
                ELSE k END AS contact_id, lower(trim(email)) AS email, trim(customer_number) AS number
    FROM (SELECT lower(replace(contact_id, '-', '')) AS k, contact_email AS email, customer_number FROM contacts
          UNION SELECT lower(replace(contact_id, '-', '')), email, customer_number FROM contact_updates)
    WHERE k NOT IN ('', '0')
),
keys AS (
    SELECT DISTINCT contact_id, 'e' || email AS key FROM records WHERE email NOT IN ('', '0', 'not found')
    UNION SELECT DISTINCT contact_id, 'n' || number FROM records WHERE number NOT IN ('', '0')
),
links AS (SELECT DISTINCT a.contact_id AS a, b.contact_id AS b FROM keys a JOIN keys b USING (key)),
reached AS (
    SELECT DISTINCT contact_id AS start, contact_id AS node FROM records
    UNION SELECT r.start, l.b FROM reached r JOIN links l ON l.a = r.node
),
persons AS (SELECT start AS contact_id, min(node) AS person_id, count(*) AS contacts FROM reached GROUP BY start)
SELECT contact_id, person_id, contacts FROM persons
