SELECT o.file_id, o.time, o.lat, o.lon, o.pr, coalesce(o.pr > g.threshold, false) AS extreme
FROM obs o CROSS JOIN gq g
