SELECT 'partner_match_maps_to_many' AS issue, partner_match_id AS id, candidates AS n
FROM map_partner_matches WHERE status = 'ambiguous'
UNION ALL
SELECT 'match_maps_to_many', match_id, count(*) FROM map_partner_matches WHERE status = 'contested' GROUP BY ALL
UNION ALL
SELECT 'partner_matches_not_mapped', NULL, count(*) FROM map_partner_matches WHERE status <> 'mapped'
UNION ALL
SELECT 'matches_not_mapped', NULL, count(*) FROM match_info WHERE id NOT IN (SELECT match_id FROM mapped_matches)
