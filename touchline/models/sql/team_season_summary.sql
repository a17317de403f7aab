SELECT * EXCLUDE (overall, competition_name, season_name) FROM team_totals WHERE overall
