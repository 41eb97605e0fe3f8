rows_t AS (
  SELECT o.lat, o.lon, o.year, o.pr, cq.threshold,
         date_diff('day', DATE '1970-01-01', CAST(o.time AS DATE)) AS d
  FROM obs o JOIN cq USING (lat, lon)
),
rolled AS (
  SELECT lat, lon, d,
         sum(pr) OVER (PARTITION BY lat, lon ORDER BY d RANGE BETWEEN 4 PRECEDING AND CURRENT ROW) AS window_total
  FROM rows_t WHERE pr IS NOT NULL
),
rx5 AS (
  SELECT lat, lon, CAST(year(DATE '1970-01-01' + CAST(d AS INTEGER)) AS INTEGER) AS year, max(window_total) AS rx5day
  FROM rolled GROUP BY lat, lon, year
),
per_year AS (
  SELECT lat, lon, year, count(pr) AS valid_days, count(*) FILTER (WHERE pr >= 1.0) AS wet_days,
         CASE WHEN count(pr) > 0 THEN coalesce(sum(pr) FILTER (WHERE pr >= 1.0), 0.0) END AS prcptot,
         max(pr) AS rx1day,
         count(*) FILTER (WHERE pr >= 10.0) AS r10mm, count(*) FILTER (WHERE pr >= 20.0) AS r20mm,
         CASE WHEN count(pr) > 0 THEN coalesce(sum(pr) FILTER (WHERE pr >= 1.0 AND pr > threshold), 0.0) END AS r95p
  FROM rows_t GROUP BY lat, lon, year
),
indices AS (
  SELECT p.lat, p.lon, p.year, p.valid_days, p.wet_days, p.prcptot,
         CASE WHEN p.wet_days > 0 THEN p.prcptot / p.wet_days END AS sdii,
         p.rx1day, r.rx5day, p.r10mm, p.r20mm, p.r95p,
         CASE WHEN p.prcptot > 0 THEN p.r95p / p.prcptot END AS r95ptot
  FROM per_year p LEFT JOIN rx5 r USING (lat, lon, year)
),
cp AS (
  SELECT lat, lon, 'prcptot' AS series, year, prcptot AS y FROM indices
  UNION ALL SELECT lat, lon, 'rx1day', year, rx1day FROM indices
  UNION ALL SELECT lat, lon, 'rx5day', year, rx5day FROM indices
  UNION ALL SELECT lat, lon, 'r95p', year, r95p FROM indices
),
cs AS (
  SELECT lat, lon, series, CAST(regr_count(y, year) AS BIGINT) AS n, regr_sxx(y, year) AS sxx, regr_syy(y, year) AS syy,
         regr_sxy(y, year) AS sxy, regr_avgx(y, year) AS ax, regr_avgy(y, year) AS ay
  FROM cp GROUP BY lat, lon, series
),
c0 AS (SELECT *, (n < 2 OR sxx IS NULL OR sxx <= 0) AS undefined, (syy = 0) AS flat,
              greatest(least(sxy / sqrt(sxx * syy), 1.0), -1.0) AS r_c FROM cs),
c1 AS (SELECT *, CASE WHEN undefined OR flat THEN NULL ELSE r_c END AS r, (n = 2 OR abs(r_c) = 1.0) AS exact FROM c0),
c2 AS (SELECT *, atan(abs(r * sqrt((n - 2) / (1.0 - r * r))) / sqrt(n - 2)) AS theta,
              CAST((n - 2) % 2 AS DOUBLE) AS m, CAST(floor((n - 2) / 2) AS BIGINT) AS terms FROM c1),
c3 AS (SELECT *, list_sum(list_transform(range(terms), lambda k:
           pow(cos(theta), 2 * k) * exp(coalesce(list_sum(list_transform(range(1, k + 1),
               lambda j: ln((2 * j - 1 + m) / (2 * j + m)))), 0)))) AS s_sum FROM c2)
SELECT lat, lon, series, CAST(n AS BIGINT) AS n,
       CASE WHEN undefined THEN NULL WHEN flat THEN 0.0 ELSE sxy / sxx END AS slope,
       CASE WHEN undefined THEN NULL WHEN flat THEN ay ELSE ay - (sxy / sxx) * ax END AS intercept,
       r, r * r AS r2,
       CASE WHEN undefined OR flat THEN NULL WHEN exact THEN 0.0
            ELSE greatest(least(CASE WHEN (n - 2) % 2 = 0 THEN 1 - coalesce(s_sum, 0) * sin(theta)
                 ELSE 1 - (2 / pi()) * (theta + coalesce(s_sum, 0) * sin(theta) * cos(theta)) END, 1.0), 0.0) END AS p_value,
       CASE WHEN undefined THEN NULL WHEN flat OR exact THEN 0.0 ELSE sqrt((1 - r * r) * syy / sxx / (n - 2)) END AS stderr
FROM c3
