SELECT count(*) AS years, avg(n) AS mean_count
FROM (SELECT v.year, count(*) AS n FROM valid v CROSS JOIN gq g WHERE v.pr > g.threshold GROUP BY v.year)
