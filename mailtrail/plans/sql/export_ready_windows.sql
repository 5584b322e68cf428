WITH windows AS (SELECT window_from, window_to FROM @include(exportable_windows) w),
actions AS (
    SELECT window_from, window_to, contact_id, activity_type AS type, activity_at AS action_at
    FROM @include(acceptable_landings) l JOIN windows ON activity_at >= window_from AND activity_at < window_to
    QUALIFY row_number() OVER (PARTITION BY window_from, window_to, activity_id ORDER BY landed_at) = 1
    UNION ALL
    SELECT window_from, window_to, contact_id, 'forwardtoafriend', start
    FROM @include(explode_recipients) r JOIN windows ON start >= window_from AND start < window_to
    WHERE contact_id <> ''
    QUALIFY row_number() OVER (PARTITION BY window_from, window_to, delivery_id, contact_id
                               ORDER BY landed_at DESC, recipient_pos DESC) = 1
)
SELECT * FROM @include(response_texts) r
