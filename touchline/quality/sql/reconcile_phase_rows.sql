PIVOT (
    SELECT 'staging_rows' AS layer, count(*) AS n FROM phases_of_play
    UNION ALL SELECT 'intermediate_rows', count(*) FROM int_phases_of_play
    UNION ALL SELECT 'mart_phases', coalesce(sum(phases), 0)::BIGINT FROM team_phase_summary
) ON layer IN ('staging_rows', 'intermediate_rows', 'mart_phases') USING max(n)
