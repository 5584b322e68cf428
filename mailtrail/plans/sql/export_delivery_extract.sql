SELECT coalesce(delivery_id, '') AS id, coalesce(strftime(start, '%Y-%m-%d %H:%M:%S'), '') AS start,
       coalesce(message_id, '') AS message_id, coalesce(status, '') AS status,
       coalesce(type, '') AS type, coalesce(contact_id, '') AS contact_id
FROM @include(delivery_facts, dstart=1900-01-01 00:00:00, dend=2200-01-01 00:00:00) d
WHERE start BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-02-29 23:59:59'
