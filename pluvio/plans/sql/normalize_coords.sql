-- standalone
SELECT file_id,
       list_transform(coord_names, lambda x: CASE WHEN x = 'latitude' THEN 'lat'
                                                  WHEN x = 'longitude' THEN 'lon' ELSE x END) AS coords,
       CAST(len(list_filter(coord_names, lambda x: x IN ('latitude', 'longitude'))) AS INTEGER) AS renamed
FROM grid_files
