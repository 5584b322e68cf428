WITH sends AS (
    SELECT campaign_cd, coalesce(cell_cd, '') AS cell_cd, contact_id, message_id, sent_at
    FROM @include(contact_history) h WHERE activity_type = 'send' AND campaign_cd <> ''
),
opens AS (SELECT contact_id, message_id, sent_at FROM @include(accepted_facts) f WHERE activity_type = 'open'),
cells AS (
    SELECT s.campaign_cd, s.cell_cd, count(DISTINCT s.contact_id) AS mailed,
           count(DISTINCT CASE WHEN o.sent_at >= s.sent_at THEN s.contact_id END) AS opened
    FROM sends s LEFT JOIN opens o ON o.contact_id = s.contact_id AND o.message_id = s.message_id
    GROUP BY s.campaign_cd, s.cell_cd
),
compared AS (
    SELECT *, CAST(sum(mailed) OVER c - mailed AS BIGINT) AS rest_mailed, CAST(sum(opened) OVER c - opened AS BIGINT) AS rest_opened
    FROM cells WINDOW c AS (PARTITION BY campaign_cd)
),
rates AS (
    SELECT *, opened / mailed AS open_rate, rest_opened / nullif(rest_mailed, 0) AS rest_rate,
           (opened + rest_opened) / (mailed + rest_mailed) AS p
    FROM compared
)
SELECT campaign_cd, cell_cd, mailed, opened, rest_mailed, rest_opened, open_rate, rest_rate,
       round((open_rate - rest_rate) / nullif(sqrt(p * (1 - p) * (1 / mailed + 1 / nullif(rest_mailed, 0))), 0), 6) AS z
FROM rates
