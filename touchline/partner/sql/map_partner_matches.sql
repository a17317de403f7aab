WITH by_id AS (
    SELECT partner_match_id, id AS match_id, 'reference' AS method
    FROM partner_matches JOIN match_info ON provider_match_id = id
), by_name AS (
    SELECT partner_match_id, match_id, 'date_and_names' AS method
    FROM partner_matches AS p
    JOIN stg_matches AS m ON p.match_date = m.match_date
        AND lower(trim(p.home_team_name, ' ')) = lower(trim(m.home_team_name, ' '))
        AND lower(trim(p.away_team_name, ' ')) = lower(trim(m.away_team_name, ' '))
    WHERE partner_match_id NOT IN (SELECT partner_match_id FROM by_id)
), claims AS (
    SELECT partner_match_id, max(method) AS method, count(match_id) AS candidates,
        CASE WHEN candidates = 1 THEN max(match_id) END AS claimed
    FROM partner_matches LEFT JOIN (SELECT * FROM by_id UNION ALL SELECT * FROM by_name) USING (partner_match_id)
    GROUP BY partner_match_id
)
SELECT partner_match_id, claimed AS match_id, method,
    CASE
        WHEN candidates = 0 THEN 'unmapped'
        WHEN candidates > 1 THEN 'ambiguous'
        WHEN count(*) OVER (PARTITION BY claimed) > 1 THEN 'contested'
        ELSE 'mapped'
    END AS status,
    candidates
FROM claims
