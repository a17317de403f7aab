WITH ids AS (
    SELECT 'dynamic_events' AS source, match_id AS scope, event_id AS id FROM dynamic_events
    UNION ALL SELECT 'phases_of_play', match_id, index::VARCHAR FROM phases_of_play
    UNION ALL SELECT 'stg_match_players', match_id, player_id::VARCHAR FROM stg_match_players
    UNION ALL SELECT 'partner_lineups', partner_match_id, partner_player_id::VARCHAR FROM partner_lineups
)
SELECT source, count(ids.source) AS row_count, count(DISTINCT id) AS distinct_ids,
    count(DISTINCT (scope, id)) FILTER (WHERE ids.source IS NOT NULL) AS distinct_pairs,
    distinct_ids = row_count AS id_is_key, distinct_pairs = row_count AS pair_is_key
FROM unnest(['dynamic_events', 'phases_of_play', 'stg_match_players', 'partner_lineups']) AS sources(source)
LEFT JOIN ids USING (source)
GROUP BY source
