SELECT coalesce(customer_number, '') AS customer_number, coalesce(contact_email, '') AS contact_email,
       coalesce(status, '') AS status,
       coalesce(strftime(created_at, '%Y-%m-%d %H:%M:%S'), '') AS created_at,
       coalesce(coalesce(custom_source, source), '') AS source,
       coalesce(first_name || ' ' || last_name, '') AS name,
       coalesce(CAST(soft_bounce_count AS VARCHAR), '') AS soft_bounce_count,
       coalesce(strftime(soft_bounce_last_date, '%Y-%m-%d %H:%M:%S'), '') AS soft_bounce_last_date,
       coalesce(CAST(hard_bounce_count AS VARCHAR), '') AS hard_bounce_count,
       coalesce(strftime(hard_bounce_last_date, '%Y-%m-%d %H:%M:%S'), '') AS hard_bounce_last_date,
       coalesce(valid, 'Y') AS valid
FROM contacts
WHERE created_at BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2023-12-31 23:59:59'
