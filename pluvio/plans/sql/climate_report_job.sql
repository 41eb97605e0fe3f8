ev AS (SELECT v.year, count(*) FILTER (WHERE v.pr > g.threshold) AS extreme_event_count
       FROM valid v CROSS JOIN gq g GROUP BY v.year),
tr AS (SELECT max(CASE WHEN series = 'avg_precipitation' THEN slope END) AS sa,
              max(CASE WHEN series = 'avg_precipitation' THEN intercept END) AS ia,
              max(CASE WHEN series = 'max_precipitation' THEN slope END) AS sm,
              max(CASE WHEN series = 'max_precipitation' THEN intercept END) AS im FROM trend)
SELECT ys.year, ys.avg_precipitation, ys.max_precipitation, tr.ia + tr.sa * ys.year AS trend_avg,
       tr.im + tr.sm * ys.year AS trend_max, g.threshold, ev.extreme_event_count
FROM ys JOIN ev USING (year) CROSS JOIN tr CROSS JOIN gq g
