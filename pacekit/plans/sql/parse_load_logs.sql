-- Load-log extract lines parsed into typed rows: four fields carry a load time and loader, three a load day.
WITH cleaned AS (
    SELECT file_name, line_no,
           regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r+$', '') AS text
    FROM load_log_lines
),
fields AS (
    SELECT file_name, line_no, string_split(text, ';') AS f FROM cleaned WHERE text <> ''
),
vals AS (
    SELECT file_name, line_no, len(f) AS n,
           CASE WHEN f[1] IN ('NULL', '') THEN NULL ELSE f[1] END AS first,
           TRY_CAST(CASE WHEN f[2] IN ('NULL', '') THEN NULL ELSE f[2] END AS BIGINT) AS rows_loaded,
           TRY_CAST(CASE WHEN f[3] IN ('NULL', '') THEN NULL ELSE f[3] END AS BIGINT) AS new_clients,
           TRY_CAST(CASE WHEN f[4] IN ('NULL', '') THEN NULL ELSE f[4] END AS INTEGER) AS loader
    FROM fields
),
typed AS (
    SELECT file_name, line_no, n, rows_loaded, new_clients,
           CASE WHEN n = 4 AND regexp_full_match(first, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
                THEN TRY_CAST(first AS TIMESTAMP) END AS loaded_at,
           CASE WHEN n = 4 THEN loader END AS loader_id,
           CASE WHEN n = 3 THEN CAST(try_strptime(first, '%Y-%m-%d') AS DATE) END AS day3
    FROM vals
)
SELECT file_name, line_no, loaded_at,
       CASE WHEN n = 4 THEN CAST(loaded_at AS DATE) ELSE day3 END AS load_day,
       rows_loaded, new_clients, loader_id
FROM typed
WHERE (n = 4 AND loaded_at IS NOT NULL) OR (n = 3 AND day3 IS NOT NULL)
