SELECT * EXCLUDE (overall) FROM team_totals WHERE NOT overall
