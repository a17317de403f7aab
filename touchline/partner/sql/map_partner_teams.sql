WITH ballots AS (
    SELECT unnest([p.home_team_id, p.away_team_id]) AS partner_team_id,
        unnest([m.home_team_id, m.away_team_id]) AS team_id
    FROM partner_matches AS p LEFT JOIN mapped_matches USING (partner_match_id)
    LEFT JOIN stg_matches AS m USING (match_id)
)
SELECT partner_team_id, team_id, count(team_id) AS votes,
    sum(count(team_id)) OVER (PARTITION BY partner_team_id)::BIGINT AS total_votes
FROM ballots
WHERE partner_team_id IS NOT NULL
GROUP BY partner_team_id, team_id
QUALIFY row_number() OVER (PARTITION BY partner_team_id ORDER BY count(team_id) DESC, team_id) = 1
