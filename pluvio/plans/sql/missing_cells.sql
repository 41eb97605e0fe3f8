SELECT lat, lon, count(*) AS rows FROM obs GROUP BY lat, lon HAVING count(pr) = 0
