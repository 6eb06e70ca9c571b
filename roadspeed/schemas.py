"""Explicit schemas of the tables and payloads roadspeed reads and writes."""

from pyspark.sql import types as T

# The six event fields in wire order.
EVENT_FIELDS = ("mid", "timestamp", "lon", "lat", "speed", "tmc_code")

EVENT = T.StructType([
    T.StructField("mid", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("tmc_code", T.IntegerType()),
])

SPEED_READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    *EVENT.fields,
    T.StructField("arrived_at", T.TimestampType()),
])

SPEED_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

FLOW_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("bbox", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TMC_LOCATIONS = T.StructType([
    T.StructField("pc", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("version", T.LongType()),
    T.StructField("road", T.StringType()),
    T.StructField("direction", T.StringType()),
])

SPEED_INDEX = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("indexed_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

# Only the access paths the jobs use; every other key of a flow response is skipped by
# the parser. Codes, speeds, ids and publish times are read as text so that quoted and
# unquoted numbers both parse and codes keep their exact spelling.
FLOW_BODY = T.StructType([
    T.StructField("RWS", T.ArrayType(T.StructType([
        T.StructField("RW", T.ArrayType(T.StructType([
            T.StructField("mid", T.StringType()),
            T.StructField("PBT", T.StringType()),
            T.StructField("FIS", T.ArrayType(T.StructType([
                T.StructField("FI", T.ArrayType(T.StructType([
                    T.StructField("TMC", T.StructType([T.StructField("PC", T.StringType())])),
                    T.StructField("CF", T.ArrayType(T.StructType([
                        T.StructField("SP", T.StringType()),
                    ]))),
                ]))),
            ]))),
        ]))),
    ]))),
])

# A stored speed document, read loosely so that each field's JSON type can be checked.
SPEED_DOCUMENT_TEXT = T.StructType([
    T.StructField("tmc_code", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("speed", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

SPEED_DOCUMENT_TYPED = T.StructType([
    T.StructField("tmc_code", T.LongType()),
    T.StructField("speed", T.DoubleType()),
])

# Job outputs, as written (partition columns last).
STORED_DOCUMENTS = T.StructType([
    T.StructField("tmc_code", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
])

DOCUMENT_FILES = T.StructType([
    T.StructField("tmc_code", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("date", T.DateType()),
])

REJECTED_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("producer", T.StringType()),
    T.StructField("batch", T.LongType()),
])

# Stored documents as typed rows, with the cell they lie in.
TYPED_DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("indexed_at", T.TimestampType()),
    T.StructField("tmc_code", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("cell", T.StringType()),
    T.StructField("date", T.DateType()),
])

# What a micro-batch adds to its windows: readings in time and late ones.
WINDOW_SUMS = T.StructType([
    T.StructField("tmc_code", T.IntegerType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("kept_sum", T.DoubleType()),
    T.StructField("kept", T.LongType()),
    T.StructField("late_sum", T.DoubleType()),
    T.StructField("late", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("newest", T.LongType()),
    T.StructField("producer", T.StringType()),
    T.StructField("batch", T.LongType()),
    T.StructField("day", T.DateType()),
])

# Map tiles of all zoom levels.
TILES = T.StructType([
    T.StructField("precision", T.IntegerType()),
    T.StructField("cell", T.StringType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("windows", T.LongType()),
    T.StructField("readings", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

# Arrival delays of the readings that a micro-batch brought for a day.
DELAY_SKETCHES = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("n", T.LongType()),
    T.StructField("sketch", T.BinaryType()),
    T.StructField("producer", T.StringType()),
    T.StructField("batch", T.LongType()),
])

# What an archive holds of its log, in runs of offsets.
POSITION_RUNS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("first_offset", T.LongType()),
    T.StructField("last_offset", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("messages", T.LongType()),
    T.StructField("batch", T.LongType()),
])

# Log records of segments that the dimension gained later.
ADDED_RECORDS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("pc", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

# The event log as the jobs here write it: the columns of a landed log, then what a record
# was made from and the run that appended it.
LOG_RECORDS = T.StructType([
    *SPEED_LOG.fields,
    T.StructField("source", T.StringType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("producer", T.StringType()),
    T.StructField("batch", T.LongType()),
])

INVALID_READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("tmc_code", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("missing", T.StringType()),
    T.StructField("producer", T.StringType()),
    T.StructField("batch", T.LongType()),
])

FIRST_READINGS = T.StructType([
    *SPEED_READINGS.fields,
    T.StructField("day", T.DateType()),
    T.StructField("batch", T.LongType()),
])

ROLLED_INDEX = T.StructType([
    T.StructField("tmc_code", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("docs", T.LongType()),
])

MERGED_INDEX = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("tmc_code", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("v", T.IntegerType()),
])
