st AS (SELECT lat, lon, avg(pr) AS avg_precipitation, max(pr) AS max_precipitation FROM valid GROUP BY lat, lon)
SELECT CAST(row_number() OVER (ORDER BY lat, lon) AS INTEGER) AS rank, lat, lon, avg_precipitation, max_precipitation
FROM (SELECT * FROM st ORDER BY lat, lon LIMIT 10)
