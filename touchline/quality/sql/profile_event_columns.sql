SELECT event_type, column_name, row_count, filled_rows, 100 * filled_rows / row_count AS pct_filled
FROM (
    UNPIVOT (
        SELECT event_type, count(*) AS row_count, count(COLUMNS(* EXCLUDE (event_type)))
        FROM dynamic_events
        GROUP BY event_type
    ) ON COLUMNS(* EXCLUDE (event_type, row_count)) INTO NAME column_name VALUE filled_rows
)
