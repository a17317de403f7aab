SELECT model, column_name, value, count(*) AS n FROM unaccepted_values GROUP BY ALL
