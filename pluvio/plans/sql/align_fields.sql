SELECT lat, lon, avg(pr) AS avg_precipitation, max(pr) AS max_precipitation, quantile_cont(pr, 0.95) AS threshold
FROM obs GROUP BY lat, lon
