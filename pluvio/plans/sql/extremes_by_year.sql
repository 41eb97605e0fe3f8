SELECT v.year, count(*) AS extreme_event_count FROM valid v CROSS JOIN gq g WHERE v.pr > g.threshold GROUP BY v.year
