dry AS (
  SELECT lat, lon, date_diff('day', DATE '1970-01-01', CAST(time AS DATE)) AS d
  FROM obs WHERE pr < 1.0
),
runs AS (
  SELECT *, d - dense_rank() OVER (PARTITION BY lat, lon ORDER BY d) AS run FROM dry
),
spells AS (
  SELECT lat, lon, max(d) AS last_day, CAST(max(d) - min(d) + 1 AS INTEGER) AS length_days
  FROM runs GROUP BY lat, lon, run
)
SELECT lat, lon, CAST(year(DATE '1970-01-01' + CAST(last_day AS INTEGER)) AS INTEGER) AS year,
       count(*) AS spells, max(length_days) AS longest_days
FROM spells GROUP BY 1, 2, 3
