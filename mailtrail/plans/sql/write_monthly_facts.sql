SELECT *, CAST(year(sent_at) AS INTEGER) AS year, CAST(month(sent_at) AS INTEGER) AS month
FROM @include(shape_activity_facts) s
WHERE year(sent_at) >= 2000
