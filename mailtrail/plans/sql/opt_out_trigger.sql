WITH facts AS (SELECT * FROM @include(accepted_facts) f),
opted AS (SELECT contact_id, min(sent_at) AS opted_out_at FROM facts WHERE activity_type = 'unsubscribe' GROUP BY contact_id),
sends AS (
    SELECT o.contact_id, s.sent_at, s.message_id, s.message_name,
           row_number() OVER (PARTITION BY o.contact_id ORDER BY s.sent_at DESC, s.activity_id DESC) AS rn
    FROM opted o JOIN facts s ON s.contact_id = o.contact_id AND s.activity_type = 'send' AND s.sent_at <= o.opted_out_at
)
SELECT o.contact_id, o.opted_out_at, s.sent_at, s.message_id, s.message_name,
       CAST(date_diff('second', s.sent_at, o.opted_out_at) AS BIGINT) AS seconds_to_opt_out
FROM opted o LEFT JOIN sends s ON s.contact_id = o.contact_id AND s.rn = 1
