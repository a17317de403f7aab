SELECT id AS match_id,
    try_cast(regexp_extract(
        trim(date_time, ' '), '^(\d{4}-\d\d-\d\d($|[T ]\d\d:\d\d(:\d\d(\.\d+)?)?))(Z|[+-]\d\d(:?\d\d)?)?$', 1
    ) AS TIMESTAMP) AS kicked_off_at,
    kicked_off_at::DATE AS match_date,
    competition_edition.competition.name AS competition_name, competition_edition.season.name AS season_name,
    home_team.id AS home_team_id, home_team.short_name AS home_team_name,
    away_team.id AS away_team_id, away_team.short_name AS away_team_name,
    home_team_score, away_team_score, stadium.name AS stadium_name, pitch_length, pitch_width,
    filename AS _source_file
FROM match_info
