WITH facts AS (
    SELECT contact_id, activity_type, CAST(date_trunc('week', sent_at) AS DATE) AS week FROM @include(accepted_facts) f
),
cohorts AS (SELECT contact_id, min(week) AS cohort_week FROM facts WHERE activity_type = 'send' GROUP BY contact_id),
sizes AS (SELECT cohort_week, count(*) AS contacts FROM cohorts GROUP BY cohort_week),
weeks AS (
    SELECT cohort_week, contacts, CAST(unnest(range(0, date_diff('day', cohort_week, last_week) // 7 + 1)) AS INTEGER) AS weeks_after
    FROM sizes, (SELECT max(week) AS last_week FROM facts) l
),
active AS (
    SELECT c.cohort_week, date_diff('day', c.cohort_week, f.week) // 7 AS weeks_after, count(DISTINCT f.contact_id) AS active
    FROM facts f JOIN cohorts c ON c.contact_id = f.contact_id
    WHERE f.activity_type IN ('open', 'click') AND f.week >= c.cohort_week GROUP BY 1, 2
)
SELECT w.cohort_week, w.weeks_after, w.contacts, coalesce(a.active, 0) AS active, coalesce(a.active, 0) / w.contacts AS share
FROM weeks w LEFT JOIN active a ON a.cohort_week = w.cohort_week AND a.weeks_after = w.weeks_after
