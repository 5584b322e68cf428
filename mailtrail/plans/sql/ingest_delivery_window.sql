SELECT * FROM @include(delivery_facts, dstart=2024-02-01 00:00:00, dend=2024-03-01 00:00:00) d
