SELECT
    'bronze' AS layer,
    'id,bar_timestamp,open_price,high_price,low_price,close_price,volume,source_file,loaded_at'
        AS column_names,
    count(*) AS n_rows
FROM bronze_bars
UNION ALL VALUES ('silver', NULL, 0), ('gold', NULL, 0)
