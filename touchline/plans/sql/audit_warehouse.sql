WITH counted AS (
    SELECT *, landed_at < '2026-01-01' AS built FROM dynamic_events
    WHERE event_type IN ('off_ball_run', 'passing_option', 'on_ball_engagement')
), played AS (
    SELECT * FROM int_player_matches WHERE match_id IN (SELECT id FROM match_info WHERE landed_at < '2026-01-01')
), totals AS (
    SELECT match_id, event_type, count(*) AS staging_rows, count(*) FILTER (built) AS intermediate_rows,
        count(fielded) FILTER (built) AS team_mart_events,
        coalesce(sum(mart_rows) FILTER (built), 0)::BIGINT AS player_mart_events
    FROM counted
    LEFT JOIN (SELECT DISTINCT match_id, team_id, true AS fielded FROM played) USING (match_id, team_id)
    LEFT JOIN (SELECT match_id, player_id, count(*) AS mart_rows FROM played GROUP BY ALL) USING (match_id, player_id)
    GROUP BY ALL
)
SELECT *, CASE
    WHEN staging_rows <> intermediate_rows THEN 'intermediate_differs'
    WHEN intermediate_rows = team_mart_events AND intermediate_rows = player_mart_events THEN 'reconciled'
    ELSE 'marts_differ'
END AS status
FROM totals
