"""Curated city-operations and environmental monitoring tables on Spark.

Raw staging feeds (rain gauges, weather stations, river gauges, satellite
grids, incident logs and registries) become typed, de-duplicated,
month-partitioned tables, kept current by incremental upserts in batch or
Structured Streaming and checked by distributed data-quality tests.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
operators), ``sources`` (scans, storage, publishing), ``plans`` (the curated
jobs and their queries) and ``streaming`` (stream versions of the jobs).
"""
