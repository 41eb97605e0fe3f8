SELECT o.year, count(*) FILTER (WHERE o.pr > g.threshold) AS extreme_event_count FROM obs o CROSS JOIN gq g GROUP BY o.year
