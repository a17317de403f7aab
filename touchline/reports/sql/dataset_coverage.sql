SELECT (SELECT count(*) FROM team_season_summary) AS teams,
    (SELECT count(DISTINCT match_id) FROM team_match_summary) AS matches,
    (SELECT count(DISTINCT player_id) FROM player_match_metrics) AS players
