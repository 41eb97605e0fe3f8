-- standalone
SELECT path AS file, CAST(year AS INTEGER) AS year, coord_names AS coords, data_vars,
       CASE WHEN list_contains(coord_names, 'lat') THEN 'lat'
            WHEN list_contains(coord_names, 'latitude') THEN 'latitude' END AS lat_name,
       CASE WHEN list_contains(coord_names, 'lon') THEN 'lon'
            WHEN list_contains(coord_names, 'longitude') THEN 'longitude' END AS lon_name,
       coord_names IS DISTINCT FROM ['time', 'lat', 'lon'] AS drift
FROM grid_files
