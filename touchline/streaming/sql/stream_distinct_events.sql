SELECT match_id, event_type, count(*) AS events, coalesce(fsum(duration), 0) AS seconds,
    coalesce(fsum(distance_covered), 0) AS distance_m, max(landed_at) AS last_landed_at
FROM latest_event_versions
GROUP BY ALL
