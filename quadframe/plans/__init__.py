"""Ready-made jobs: each takes a Spark session and the folder of input tables
and returns the DataFrame of one standard query."""
