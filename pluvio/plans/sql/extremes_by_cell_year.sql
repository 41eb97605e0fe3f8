SELECT o.lat, o.lon, o.year, count(*) FILTER (WHERE o.pr > c.threshold) AS extreme_event_count
FROM obs o JOIN cq c USING (lat, lon) GROUP BY o.lat, o.lon, o.year
