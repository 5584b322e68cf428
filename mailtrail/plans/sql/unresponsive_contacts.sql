WITH facts AS (SELECT * FROM @include(accepted_facts) f),
answered AS (SELECT contact_id, max(sent_at) AS last_response_at FROM facts WHERE activity_type IN ('open', 'click') GROUP BY contact_id)
SELECT s.contact_id, count(*) AS unanswered_sends, min(s.sent_at) AS first_unanswered_at, max(s.sent_at) AS last_unanswered_at,
       max(a.last_response_at) AS last_response_at
FROM facts s LEFT JOIN answered a ON a.contact_id = s.contact_id
WHERE s.activity_type = 'send' AND (a.last_response_at IS NULL OR s.sent_at > a.last_response_at)
GROUP BY s.contact_id
