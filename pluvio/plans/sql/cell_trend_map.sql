cp AS (SELECT lat, lon, year, avg(pr) AS y FROM valid GROUP BY lat, lon, year),
cs AS (
  SELECT lat, lon, regr_count(y, year) AS n, regr_sxx(y, year) AS sxx, regr_syy(y, year) AS syy,
         regr_sxy(y, year) AS sxy, regr_avgx(y, year) AS ax, regr_avgy(y, year) AS ay
  FROM cp GROUP BY lat, lon
),
c0 AS (SELECT *, (n < 2 OR sxx IS NULL OR sxx <= 0) AS undefined, (syy = 0) AS flat,
              greatest(least(sxy / sqrt(sxx * syy), 1.0), -1.0) AS r_c FROM cs),
c1 AS (SELECT *, CASE WHEN undefined OR flat THEN NULL ELSE r_c END AS r, (n = 2 OR abs(r_c) = 1.0) AS exact FROM c0),
c2 AS (SELECT *, atan(abs(r * sqrt((n - 2) / (1.0 - r * r))) / sqrt(n - 2)) AS theta,
              CAST((n - 2) % 2 AS DOUBLE) AS m, CAST(floor((n - 2) / 2) AS BIGINT) AS terms FROM c1),
c3 AS (SELECT *, list_sum(list_transform(range(terms), lambda k:
           pow(cos(theta), 2 * k) * exp(coalesce(list_sum(list_transform(range(1, k + 1),
               lambda j: ln((2 * j - 1 + m) / (2 * j + m)))), 0)))) AS s_sum FROM c2)
SELECT lat, lon, CAST(n AS BIGINT) AS n,
       CASE WHEN undefined THEN NULL WHEN flat THEN 0.0 ELSE sxy / sxx END AS slope,
       CASE WHEN undefined THEN NULL WHEN flat THEN ay ELSE ay - (sxy / sxx) * ax END AS intercept,
       r, r * r AS r2,
       CASE WHEN undefined OR flat THEN NULL WHEN exact THEN 0.0
            ELSE greatest(least(CASE WHEN (n - 2) % 2 = 0 THEN 1 - coalesce(s_sum, 0) * sin(theta)
                 ELSE 1 - (2 / pi()) * (theta + coalesce(s_sum, 0) * sin(theta) * cos(theta)) END, 1.0), 0.0) END AS p_value,
       CASE WHEN undefined THEN NULL WHEN flat OR exact THEN 0.0 ELSE sqrt((1 - r * r) * syy / sxx / (n - 2)) END AS stderr
FROM c3
