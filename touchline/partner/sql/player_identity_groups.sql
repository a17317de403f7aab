WITH RECURSIVE trusted AS (
    SELECT partner_player_id, player_id
    FROM player_links
    QUALIFY 2 * score > sum(score) OVER (PARTITION BY partner_player_id)
        OR 2 * score > sum(score) OVER (PARTITION BY player_id)
), reached(player_id, other_id) AS (
    SELECT player_id, player_id FROM int_player_matches WHERE player_id IS NOT NULL
    UNION
    SELECT reached.player_id, back.player_id
    FROM reached JOIN trusted AS forth ON forth.player_id = other_id JOIN trusted AS back USING (partner_player_id)
)
SELECT reached.player_id, min(other_id) AS person_id, count(DISTINCT other_id) AS player_ids,
    count(DISTINCT partner_player_id) AS partner_ids
FROM reached LEFT JOIN trusted ON trusted.player_id = other_id
GROUP BY ALL
