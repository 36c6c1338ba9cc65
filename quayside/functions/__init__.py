"""Column expressions: time, grid cells, geometry, geodesic distance and
labels. All are built from Spark's own functions so they stay JVM-side."""
