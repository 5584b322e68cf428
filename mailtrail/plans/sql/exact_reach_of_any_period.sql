WITH ranges AS (
    SELECT request_id, min(slice_start) AS range_from, max(slice_end) AS range_to
    FROM @include(split_by_month) s GROUP BY request_id
)
SELECT r.request_id, r.range_from, r.range_to, count(DISTINCT f.contact_id) AS reach,
       count(DISTINCT CASE WHEN f.activity_type IN ('open', 'click') THEN f.contact_id END) AS responders
FROM ranges r
LEFT JOIN @include(accepted_facts) f ON f.sent_at >= CAST(r.range_from AS TIMESTAMP) AND f.sent_at < CAST(r.range_to AS TIMESTAMP)
GROUP BY r.request_id, r.range_from, r.range_to
