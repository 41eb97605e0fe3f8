SELECT year, avg_precipitation, max_precipitation FROM ys
