SELECT lat, lon, year, count(pr) AS valid_days, count(*) FILTER (WHERE pr IS NULL) AS missing_days,
       avg(pr) AS avg_precipitation, max(pr) AS max_precipitation
FROM obs GROUP BY lat, lon, year
