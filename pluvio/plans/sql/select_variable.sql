-- standalone
SELECT file_id,
       CASE WHEN coalesce(list_contains(data_vars, var_name), false) THEN var_name ELSE data_vars[1] END AS variable,
       coalesce(list_contains(data_vars, var_name), false) AS by_name
FROM grid_files
