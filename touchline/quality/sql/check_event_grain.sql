SELECT * FROM (SELECT match_id, event_id, count(*) AS n FROM dynamic_events GROUP BY ALL) WHERE n > 1
