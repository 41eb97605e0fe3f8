SELECT year, count(pr) AS valid_count, avg(pr) AS avg_precipitation, max(pr) AS max_precipitation FROM valid GROUP BY year
