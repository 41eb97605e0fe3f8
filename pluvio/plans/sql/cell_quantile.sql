SELECT lat, lon, n, threshold FROM cq
