d AS (SELECT file_id, t, lat, lon, raw, count(*) AS copies FROM grid_values GROUP BY file_id, t, lat, lon, raw),
per AS (
  SELECT d.file_id, sum(d.copies) AS stored_rows, count(*) AS distinct_rows,
         count(*) FILTER (WHERE (lower(CAST(d.raw AS VARCHAR)) = 'nan')) AS nan_values,
         count(*) FILTER (WHERE f.file_id IS NOT NULL AND NOT (lower(CAST(d.raw AS VARCHAR)) = 'nan') AND f.fill_value IS NOT NULL
                          AND CAST(d.raw AS DOUBLE) = f.fill_value) AS fill_values,
         count(*) FILTER (WHERE f.file_id IS NOT NULL AND NOT (lower(CAST(d.raw AS VARCHAR)) = 'nan')
                          AND NOT coalesce(CAST(d.raw AS DOUBLE) = f.fill_value, false)
                          AND CAST(d.raw AS DOUBLE) * f.scale_factor + f.add_offset < 0) AS negative_values,
         count(*) FILTER (WHERE f.file_id IS NOT NULL
                          AND (d.lat NOT BETWEEN -90 AND 90 OR d.lon NOT BETWEEN -180 AND 180)) AS bad_coords,
         count(*) FILTER (WHERE f.file_id IS NOT NULL AND year(f.reference + to_microseconds(
                          CAST(round(d.t * f.step_micros) AS BIGINT))) <> f.file_year) AS out_of_year
  FROM d LEFT JOIN files f USING (file_id)
  GROUP BY d.file_id
),
ids AS (SELECT file_id FROM grid_files)
SELECT coalesce(i.file_id, p.file_id) AS file_id, i.file_id IS NOT NULL AS known,
       coalesce(p.stored_rows, 0) AS stored_rows, coalesce(p.stored_rows - p.distinct_rows, 0) AS repeated_rows,
       coalesce(p.nan_values, 0) AS nan_values,
       CASE WHEN i.file_id IS NOT NULL THEN coalesce(p.fill_values, 0) END AS fill_values,
       CASE WHEN i.file_id IS NOT NULL THEN coalesce(p.negative_values, 0) END AS negative_values,
       CASE WHEN i.file_id IS NOT NULL THEN coalesce(p.bad_coords, 0) END AS bad_coords,
       CASE WHEN i.file_id IS NOT NULL THEN coalesce(p.out_of_year, 0) END AS out_of_year
FROM ids i FULL JOIN per p USING (file_id)
