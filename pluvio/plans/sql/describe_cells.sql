st AS (SELECT lat, lon, avg(pr) AS avg_precipitation, max(pr) AS max_precipitation FROM valid GROUP BY lat, lon),
agg AS (
  SELECT 'lat' AS column_name, count(lat) AS c, avg(lat) AS m, stddev_samp(lat) AS s, min(lat) AS mn,
         quantile_cont(lat, 0.25) AS q1, quantile_cont(lat, 0.5) AS q2, quantile_cont(lat, 0.75) AS q3, max(lat) AS mx FROM st
  UNION ALL
  SELECT 'lon', count(lon), avg(lon), stddev_samp(lon), min(lon),
         quantile_cont(lon, 0.25), quantile_cont(lon, 0.5), quantile_cont(lon, 0.75), max(lon) FROM st
  UNION ALL
  SELECT 'avg_precipitation', count(avg_precipitation), avg(avg_precipitation), stddev_samp(avg_precipitation),
         min(avg_precipitation), quantile_cont(avg_precipitation, 0.25), quantile_cont(avg_precipitation, 0.5),
         quantile_cont(avg_precipitation, 0.75), max(avg_precipitation) FROM st
  UNION ALL
  SELECT 'max_precipitation', count(max_precipitation), avg(max_precipitation), stddev_samp(max_precipitation),
         min(max_precipitation), quantile_cont(max_precipitation, 0.25), quantile_cont(max_precipitation, 0.5),
         quantile_cont(max_precipitation, 0.75), max(max_precipitation) FROM st
)
SELECT a.column_name, s.statistic,
       CASE s.statistic WHEN 'count' THEN CAST(a.c AS DOUBLE) WHEN 'mean' THEN a.m WHEN 'std' THEN a.s
            WHEN 'min' THEN a.mn WHEN '25%' THEN a.q1 WHEN '50%' THEN a.q2 WHEN '75%' THEN a.q3
            WHEN 'max' THEN a.mx END AS value
FROM agg a CROSS JOIN (VALUES ('count'), ('mean'), ('std'), ('min'), ('25%'), ('50%'), ('75%'), ('max')) s(statistic)
