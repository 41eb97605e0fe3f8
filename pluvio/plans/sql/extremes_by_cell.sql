per AS (
  SELECT o.lat, o.lon, count(o.pr) AS valid_days, c.threshold AS cell_threshold, g.threshold AS global_threshold,
         count(*) FILTER (WHERE o.pr > c.threshold) AS cell_events,
         count(*) FILTER (WHERE o.pr > g.threshold) AS global_events
  FROM obs o JOIN cq c USING (lat, lon) CROSS JOIN gq g
  GROUP BY o.lat, o.lon, c.threshold, g.threshold
)
SELECT lat, lon, valid_days, cell_threshold, global_threshold, cell_events, global_events,
       CAST(cell_events AS DOUBLE) / nullif(valid_days, 0) AS cell_share,
       CAST(global_events AS DOUBLE) / nullif(valid_days, 0) AS global_share
FROM per
