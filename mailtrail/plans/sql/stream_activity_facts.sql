SELECT * EXCLUDE (first_landed_at, delivery_group_id, delivery_group_name)
FROM @include(accepted_facts) f
