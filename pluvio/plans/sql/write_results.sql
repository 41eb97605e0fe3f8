SELECT 'spatial_stats' AS name, (SELECT count(*) FROM (SELECT DISTINCT lat, lon FROM valid)) AS rows
UNION ALL SELECT 'yearly_stats', (SELECT count(*) FROM ys)
UNION ALL SELECT 'linear_trend', (SELECT count(*) FROM trend)
UNION ALL SELECT 'extreme_summary', 1
UNION ALL SELECT 'extremes_by_year', (SELECT count(DISTINCT v.year) FROM valid v CROSS JOIN gq g WHERE v.pr > g.threshold)
UNION ALL SELECT 'histogram', CASE WHEN (SELECT count(*) FROM valid) > 0 THEN 60 ELSE 0 END
