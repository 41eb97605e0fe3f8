SELECT year,
       CASE WHEN sum(cos(radians(lat))) <> 0 THEN sum(pr * cos(radians(lat))) / sum(cos(radians(lat))) END
         AS weighted_avg_precipitation,
       avg(pr) AS avg_precipitation, max(pr) AS max_precipitation, count(pr) AS valid_count
FROM valid GROUP BY year
