WITH typed(event_type, events) AS (VALUES
    ('off_ball_run', (SELECT count(*) FROM int_off_ball_runs)),
    ('passing_option', (SELECT count(*) FROM int_passing_options)),
    ('on_ball_engagement', (SELECT count(*) FROM int_on_ball_engagements))
)
SELECT 'intermediate' AS layer, * FROM typed
UNION ALL
SELECT 'staging (filtered)', event_type, count(*) FROM dynamic_events SEMI JOIN typed USING (event_type) GROUP BY ALL
