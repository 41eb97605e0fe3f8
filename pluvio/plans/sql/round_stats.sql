st AS (SELECT lat, lon, avg(pr) AS avg_precipitation, max(pr) AS max_precipitation FROM valid GROUP BY lat, lon)
SELECT round_even(lat * CAST(1000 AS DOUBLE), 0) / 1000 AS lat, round_even(lon * CAST(1000 AS DOUBLE), 0) / 1000 AS lon,
       round_even(avg_precipitation * CAST(1000 AS DOUBLE), 0) / 1000 AS avg_precipitation,
       round_even(max_precipitation * CAST(1000 AS DOUBLE), 0) / 1000 AS max_precipitation
FROM st
