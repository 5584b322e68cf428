SELECT * EXCLUDE (first_landed_at) FROM @include(accepted_facts) f
WHERE sent_at >= TIMESTAMP '2024-02-01 00:00:00' AND sent_at < TIMESTAMP '2024-03-01 00:00:00'
