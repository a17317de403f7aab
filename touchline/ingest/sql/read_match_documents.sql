SELECT path AS _source_file, id IS NOT NULL AS accepted, id AS match_id, date_time,
    competition_edition.competition.name AS competition_name,
    home_team.short_name AS home_team_name, away_team.short_name AS away_team_name,
    len(players) AS listed_players,
    list_sum([player.playing_time.total.minutes_played FOR player IN players]) AS total_minutes
FROM provider_files LEFT JOIN offered_documents ON path = filename
WHERE regexp_full_match(path, 'match_info/[^/]*\.json')
