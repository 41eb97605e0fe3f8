py AS (SELECT v.year, max(v.pr) AS max_precipitation, count(*) FILTER (WHERE v.pr > g.threshold) AS events
       FROM valid v CROSS JOIN gq g GROUP BY v.year),
mc AS (SELECT avg(events) AS mean_count FROM py WHERE events > 0)
SELECT py.year, printf('%.1f', py.max_precipitation) AS max_label, format('{:,}', py.events) AS count_label,
       'Mean: ' || format('{:,.0f}', mc.mean_count) AS mean_label
FROM py CROSS JOIN mc
