st AS (SELECT DISTINCT file_id, time FROM all_obs),
g AS (SELECT file_id, time,
             CAST(epoch_us(time) - epoch_us(lag(time) OVER (PARTITION BY file_id ORDER BY time)) AS DOUBLE) / 3600000000 AS gap
      FROM st)
SELECT file_id, count(*) AS steps, min(time) AS first, max(time) AS last,
       min(gap) AS min_gap_hours, max(gap) AS max_gap_hours
FROM g GROUP BY file_id
