dry AS (
  SELECT lat, lon, date_diff('day', DATE '1970-01-01', CAST(time AS DATE)) AS d, pr
  FROM obs WHERE pr < 1.0
),
runs AS (
  SELECT *, d - dense_rank() OVER (PARTITION BY lat, lon ORDER BY d) AS run FROM dry
)
SELECT lat, lon, DATE '1970-01-01' + CAST(min(d) AS INTEGER) AS start_date,
       DATE '1970-01-01' + CAST(max(d) AS INTEGER) AS end_date,
       CAST(max(d) - min(d) + 1 AS INTEGER) AS length_days,
       max(pr) AS peak_precipitation, sum(pr) AS total_precipitation
FROM runs GROUP BY lat, lon, run
