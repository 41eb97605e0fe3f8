files AS (
  SELECT file_id,
         CAST(year AS INTEGER) AS file_year,
         fill_value, scale_factor, add_offset,
         CASE lower(regexp_extract(time_units, '^\s*([A-Za-z]+)\s+since\s', 1))
              WHEN 'days' THEN 86400000000 WHEN 'day' THEN 86400000000
              WHEN 'hours' THEN 3600000000 WHEN 'hour' THEN 3600000000
              WHEN 'minutes' THEN 60000000 WHEN 'minute' THEN 60000000
              WHEN 'seconds' THEN 1000000 WHEN 'second' THEN 1000000 END AS step_micros,
         CAST(regexp_extract(time_units, 'since\s+(.+?)\s*$', 1) AS TIMESTAMP) AS reference
  FROM grid_files
),
decoded AS (
  SELECT v.file_id, v.t, v.lat, v.lon,
         f.reference + to_microseconds(CAST(round(v.t * f.step_micros) AS BIGINT)) AS time,
         CASE WHEN lower(CAST(v.raw AS VARCHAR)) = 'nan' OR coalesce(CAST(v.raw AS DOUBLE) = f.fill_value, false) THEN NULL
              ELSE CAST(v.raw AS DOUBLE) * f.scale_factor + f.add_offset END AS pr
  FROM grid_values v JOIN files f USING (file_id)
),
all_obs AS (
  SELECT file_id, time, lat, lon, pr, CAST(year(time) AS INTEGER) AS year FROM decoded
),
obs AS (
  SELECT DISTINCT ON (file_id, t, lat, lon) file_id, time, lat, lon, pr, CAST(year(time) AS INTEGER) AS year
  FROM decoded
),
valid AS (SELECT * FROM obs WHERE pr IS NOT NULL),
gq AS (SELECT quantile_cont(pr, 0.95) AS threshold FROM valid),
cq AS (SELECT lat, lon, count(pr) AS n, quantile_cont(pr, 0.95) AS threshold FROM obs GROUP BY lat, lon),
ys AS (SELECT year, avg(pr) AS avg_precipitation, max(pr) AS max_precipitation FROM valid GROUP BY year),
pts AS (
  SELECT 'avg_precipitation' AS series, year, avg_precipitation AS observed FROM ys
  UNION ALL
  SELECT 'max_precipitation', year, max_precipitation FROM ys
),
suff AS (
  SELECT series, regr_count(observed, year) AS n, regr_sxx(observed, year) AS sxx, regr_syy(observed, year) AS syy,
         regr_sxy(observed, year) AS sxy, regr_avgx(observed, year) AS ax, regr_avgy(observed, year) AS ay
  FROM pts GROUP BY series
),
fit0 AS (
  SELECT *, (n < 2 OR sxx IS NULL OR sxx <= 0) AS undefined, (syy = 0) AS flat,
         greatest(least(sxy / sqrt(sxx * syy), 1.0), -1.0) AS r_c
  FROM suff
),
fit1 AS (
  SELECT *, CASE WHEN undefined OR flat THEN NULL ELSE r_c END AS r,
         (n = 2 OR abs(r_c) = 1.0) AS exact
  FROM fit0
),
fit2 AS (
  SELECT *, atan(abs(r * sqrt((n - 2) / (1.0 - r * r))) / sqrt(n - 2)) AS theta,
         CAST((n - 2) % 2 AS DOUBLE) AS m, CAST(floor((n - 2) / 2) AS BIGINT) AS terms
  FROM fit1
),
fit3 AS (
  SELECT *, list_sum(list_transform(range(terms), lambda k:
           pow(cos(theta), 2 * k) * exp(coalesce(list_sum(list_transform(range(1, k + 1),
               lambda j: ln((2 * j - 1 + m) / (2 * j + m)))), 0)))) AS s_sum
  FROM fit2
),
trend AS (
  SELECT series, CAST(n AS BIGINT) AS n,
         CASE WHEN undefined THEN NULL WHEN flat THEN 0.0 ELSE sxy / sxx END AS slope,
         CASE WHEN undefined THEN NULL WHEN flat THEN ay ELSE ay - (sxy / sxx) * ax END AS intercept,
         r, r * r AS r2,
         CASE WHEN undefined OR flat THEN NULL WHEN exact THEN 0.0
              ELSE greatest(least(CASE WHEN (n - 2) % 2 = 0 THEN 1 - coalesce(s_sum, 0) * sin(theta)
                   ELSE 1 - (2 / pi()) * (theta + coalesce(s_sum, 0) * sin(theta) * cos(theta)) END, 1.0), 0.0) END AS p_value,
         CASE WHEN undefined THEN NULL WHEN flat OR exact THEN 0.0
              ELSE sqrt((1 - r * r) * syy / sxx / (n - 2)) END AS stderr
  FROM fit3
)
