WITH facts AS (SELECT * FROM @include(accepted_facts) f),
clicked AS (
    SELECT u.activity_id, u.contact_id, u.sent_at AS opted_out_at, max(c.sent_at) AS clicked_at
    FROM facts u JOIN facts c ON c.contact_id = u.contact_id AND c.activity_type = 'click' AND c.sent_at <= u.sent_at
    WHERE u.activity_type = 'unsubscribe' GROUP BY u.activity_id, u.contact_id, u.sent_at
),
opened AS (
    SELECT u.activity_id, u.contact_id, u.opted_out_at, u.clicked_at, max(o.sent_at) AS opened_at
    FROM clicked u JOIN facts o ON o.contact_id = u.contact_id AND o.activity_type = 'open' AND o.sent_at <= u.clicked_at
    GROUP BY u.activity_id, u.contact_id, u.opted_out_at, u.clicked_at
),
mailed AS (
    SELECT u.activity_id, u.contact_id, u.opted_out_at, u.clicked_at, u.opened_at, max(s.sent_at) AS mailed_at
    FROM opened u JOIN facts s ON s.contact_id = u.contact_id AND s.activity_type = 'send' AND s.sent_at <= u.opened_at
    GROUP BY u.activity_id, u.contact_id, u.opted_out_at, u.clicked_at, u.opened_at
)
SELECT activity_id, contact_id, mailed_at, opened_at, clicked_at, opted_out_at
FROM mailed WHERE opted_out_at <= mailed_at + INTERVAL 7 DAY
