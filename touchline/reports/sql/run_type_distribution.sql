-- Quotients are cut off in integer arithmetic and then rounded as decimals.
SELECT row_number() OVER (ORDER BY count(*) DESC, event_subtype) AS position,
    event_subtype AS run_type, count(*) AS runs,
    round(10000 * count(*) FILTER (WHERE received) // count(*) * 0.01, 1)::DOUBLE AS pct_received,
    round(sum((distance_covered * 1e6)::BIGINT) // count(distance_covered) * 0.000001, 1)::DOUBLE AS avg_distance_m,
    round(sum((speed_avg * 1e6)::BIGINT) // count(speed_avg) * 0.000001, 1)::DOUBLE AS avg_speed_kmh
FROM dynamic_events
WHERE event_type = 'off_ball_run'
GROUP BY event_subtype
