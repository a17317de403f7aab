SELECT landed_at::DATE AS landed_on, count(*) AS events,
    count(*) FILTER (WHERE e.match_id IS NULL OR event_id IS NULL) AS null_keys,
    count(*) FILTER (
        WHERE coalesce(event_type, '')
            NOT IN ('off_ball_run', 'passing_option', 'on_ball_engagement', 'player_possession')
    ) AS bad_types,
    count(e.match_id) - count(m.match_id) AS orphans,
    count(*) FILTER (WHERE landed_at > kicked_off_at + INTERVAL 72 HOURS) AS late_events
FROM dynamic_events AS e LEFT JOIN stg_matches AS m USING (match_id)
GROUP BY ALL
