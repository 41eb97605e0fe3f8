SELECT o.year, avg(o.pr) AS avg_precipitation, max(o.pr) AS max_precipitation,
       count(*) FILTER (WHERE o.pr > c.threshold) AS extreme_event_count,
       (SELECT avg(threshold) FROM cq) AS mean_threshold
FROM obs o JOIN cq c USING (lat, lon) GROUP BY o.year
