SELECT count(*) FILTER (WHERE o.pr > c.threshold) AS event_count FROM obs o JOIN cq c USING (lat, lon)
