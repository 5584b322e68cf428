SELECT contact_id FROM @include(pending_ids, pstart=2024-02-01 00:00:00, pend=2024-03-01 00:00:00) p
