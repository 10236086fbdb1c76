"""tripgrid: Spark-native ingestion and reporting for trip uploads.

Trip files arrive as ``;``-delimited text with WKT points and day-first times.
tripgrid validates and parses them into a typed *bronze* trip table, counts
similar trips (same region, 0.1 degree origin and destination cells and period
of day) into *silver*, and answers weekly, regional, spatial and datasource
reports over the stored trips.  Everything is expressed as lazy DataFrame
transformations so Catalyst can prune, push down and plan the work.
"""

__all__ = ["schemas", "session"]
