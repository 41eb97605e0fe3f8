tot AS (
  SELECT count(o.pr) AS valid_count,
         count(*) FILTER (WHERE o.pr > g.threshold) AS global_events,
         count(*) FILTER (WHERE o.pr > c.threshold) AS cell_events
  FROM obs o JOIN cq c USING (lat, lon) CROSS JOIN gq g
),
sc AS (
  SELECT 'global' AS scope, (SELECT threshold FROM gq) AS threshold, global_events AS events, valid_count FROM tot
  UNION ALL
  SELECT 'cell', (SELECT avg(threshold) FROM cq), cell_events, valid_count FROM tot
)
SELECT scope, threshold, events, valid_count, CAST(events AS DOUBLE) * 100.0 / nullif(valid_count, 0) AS event_percent FROM sc
