"""DataFrame operators: geometry, nearest joins, rasters, graphs."""
