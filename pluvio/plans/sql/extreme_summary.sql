SELECT g.threshold, count(v.pr) AS valid_count,
       count(v.pr) FILTER (WHERE v.pr > g.threshold) AS event_count,
       CAST(count(v.pr) FILTER (WHERE v.pr > g.threshold) AS DOUBLE) * 100.0 / nullif(count(v.pr), 0) AS event_percent
FROM gq g LEFT JOIN valid v ON true
GROUP BY g.threshold
