"""Named jobs and reports over a data directory (see `sources.datasets`).

Each takes `(spark, data_dir)` and returns a DataFrame. Queries that write tables also accept a
`warehouse`, which defaults to a temporary warehouse scoped to the Spark session.
"""
