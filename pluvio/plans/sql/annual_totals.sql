SELECT lat, lon, year, sum(pr) AS total_precipitation, count(pr) AS valid_days,
       count(*) FILTER (WHERE pr IS NULL) AS missing_days
FROM obs GROUP BY lat, lon, year
