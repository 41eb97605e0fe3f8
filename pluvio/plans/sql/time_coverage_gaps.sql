days AS (SELECT DISTINCT file_id, CAST(time AS DATE) AS day FROM all_obs),
cal AS (
  SELECT file_id, CAST(year AS INTEGER) AS year,
         CAST(unnest(generate_series(make_date(CAST(year AS INTEGER), 1, 1), make_date(CAST(year AS INTEGER), 12, 31),
                                     INTERVAL 1 DAY)) AS DATE) AS day
  FROM grid_files
)
SELECT c.file_id, c.year, c.day FROM cal c ANTI JOIN days d ON c.file_id = d.file_id AND c.day = d.day
