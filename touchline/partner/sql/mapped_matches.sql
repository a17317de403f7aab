-- The one-to-one part of the match mapping.
SELECT partner_match_id, match_id FROM map_partner_matches WHERE status = 'mapped'
