WITH stored AS (
    SELECT match_id, count(*) AS n, coalesce(fsum(distance_covered), 0) AS metres FROM dynamic_events GROUP BY ALL
), delivered AS (
    SELECT match_id, count(*) AS n, coalesce(fsum(distance_covered), 0) AS metres
    FROM stg_dynamic_events SEMI JOIN ingest_changed_items USING (match_id)
    GROUP BY ALL
)
SELECT match_id,
    CASE WHEN delivered.n IS NULL THEN 'kept' WHEN stored.n IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
    coalesce(stored.n, 0) AS rows_before, coalesce(delivered.n, stored.n) AS rows_after,
    coalesce(delivered.metres, stored.metres) AS distance_m
FROM stored FULL JOIN delivered USING (match_id)
