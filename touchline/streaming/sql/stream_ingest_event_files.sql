SELECT _source_file, match_id, event_type, count(*) AS events, count(*) FILTER (WHERE received) AS received_events,
    count(DISTINCT player_id) AS players, coalesce(fsum(distance_covered), 0) AS distance_m
FROM stg_dynamic_events
GROUP BY ALL
