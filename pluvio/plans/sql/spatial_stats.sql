SELECT lat, lon, avg(pr) AS avg_precipitation, max(pr) AS max_precipitation FROM valid GROUP BY lat, lon
