-- levenshtein counts bytes, so the letters of each pair are first replaced by single-byte ones.
WITH pairs AS (
    SELECT partner_match_id, m.match_id, abs(p.match_date - m.match_date) AS day_gap,
        [lower(trim(name, ' ')) FOR name IN [p.home_team_name, p.away_team_name, m.home_team_name, m.away_team_name]]
            AS names
    FROM partner_matches AS p JOIN stg_matches AS m ON m.match_date BETWEEN p.match_date - 1 AND p.match_date + 1
    WHERE partner_match_id IN (SELECT partner_match_id FROM map_partner_matches WHERE candidates <> 1)
        AND m.match_id NOT IN (SELECT match_id FROM mapped_matches)
), alphabets AS (
    SELECT *, array_to_string(list_distinct(string_split(array_to_string(names, ''), '')), '') AS letters,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM pairs
    WHERE list_count(names) = 4
), distances AS (
    SELECT *, [translate(name, letters, bytes) FOR name IN names] AS n,
        levenshtein(n[1], n[3]) + levenshtein(n[2], n[4]) AS straight,
        levenshtein(n[1], n[4]) + levenshtein(n[2], n[3]) AS crossed
    FROM alphabets
)
SELECT partner_match_id,
    row_number() OVER (PARTITION BY partner_match_id ORDER BY least(straight, crossed), day_gap, match_id) AS position,
    match_id, least(straight, crossed) AS name_distance, day_gap, crossed < straight AS swapped
FROM distances
WHERE least(straight, crossed) <= 8
QUALIFY position <= 3
