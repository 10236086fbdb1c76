"""Column names and schemas of the trip tables."""

from pyspark.sql import types as T

# Fields of a landed trip file, in the order the upload form writes them.
RAW_FIELDS = ["region", "origin_coord", "destination_coord", "datetime", "datasource"]

RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_FIELDS])

BRONZE_COLUMNS = [
    "region", "datasource", "origin_latitude", "origin_longitude",
    "destiny_latitude", "destiny_longitude", "trip_datetime", "period_of_day", "upload_id",
]

BRONZE_SCHEMA = T.StructType([
    T.StructField("region", T.StringType(), False),
    T.StructField("datasource", T.StringType(), False),
    T.StructField("origin_latitude", T.DoubleType(), False),
    T.StructField("origin_longitude", T.DoubleType(), False),
    T.StructField("destiny_latitude", T.DoubleType(), False),
    T.StructField("destiny_longitude", T.DoubleType(), False),
    T.StructField("trip_datetime", T.TimestampNTZType(), False),
    T.StructField("period_of_day", T.StringType(), False),
    T.StructField("upload_id", T.LongType(), False),
])

COORDINATES = ["origin_latitude", "origin_longitude", "destiny_latitude", "destiny_longitude"]

# The six-part key of a "similar trip": region, both snapped points and period.
SILVER_KEYS = ["region", *COORDINATES, "period_of_day"]

SILVER_COLUMNS = ["upload_id", *SILVER_KEYS, "number_of_trips"]

CALENDAR_COLUMNS = ["start_date", "end_date", "number_of_the_week"]

# Longest region or datasource text the stored table accepts.
MAX_TEXT_LENGTH = 100
