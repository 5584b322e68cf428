SELECT d.message_id, m.message_name,
       CAST(count(DISTINCT d.delivery_id) AS BIGINT) AS forwards,
       CAST(count(DISTINCT d.contact_id) AS BIGINT) AS recipients,
       min(d.start) AS first_forward_at, max(d.start) AS last_forward_at
FROM @include(delivery_facts, dstart=2024-01-01 00:00:00, dend=2024-04-01 00:00:00) d
LEFT JOIN messages m ON m.message_id = d.message_id
GROUP BY d.message_id, m.message_name
