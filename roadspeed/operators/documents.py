"""Speed documents: rendering, reading stored ones back, and index maintenance.

A speed document is ``{tmc_code, location, speed, timestamp}``: the segment code,
``'lat,lon'`` text, the window's mean speed, and the window's exclusive end as
``yyyy-MM-dd'T'HH:mm:ss+0000``. Its id is ``<tmc_code>-<window end in epoch ms>``, so
re-sending a document replaces it instead of duplicating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspeed import schemas
from roadspeed.functions.geohash import geohash
from roadspeed.functions.text import one_json_object, location_text
from roadspeed.functions.timefmt import DOCUMENT_TIME_PATTERN, MS_PER_HOUR, parse_offset_time_ms, utc_text

DOCUMENT_COLUMNS = ("tmc_code", "location", "speed", "timestamp")
LOCATION_PATTERN = r"^(-?\d+(?:\.\d+)?),(-?\d+(?:\.\d+)?)(?![\s\S])"
INT_PATTERN = r"^-?\d+(?![\s\S])"


def document_id(tmc_code="tmc_code", end_ms="end_ms") -> F.Column:
    return F.concat(F.col(tmc_code).cast("string"), F.lit("-"), F.col(end_ms).cast("string"))


def to_documents(windows: DataFrame, *keep: str) -> DataFrame:
    """Documents of window speeds, with ``id``, ``end_ms`` and columns to ``keep`` for sinks."""
    end_ms = F.unix_millis("window_end")
    return (windows.select("tmc_code", location_text("lat", "lon").alias("location"), "speed",
                           end_ms.alias("end_ms"), *keep)
            .select("tmc_code", "location", "speed", utc_text("end_ms").alias("timestamp"),
                    document_id().alias("id"), "end_ms", *keep))


def bulk_lines(documents: DataFrame, index: str) -> DataFrame:
    """Bulk-index line pairs: ``id``, the action line and the compact document line."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"),
                                         F.col("id").alias("_id")).alias("index")))
    doc = F.to_json(F.struct(*[F.col(c) for c in DOCUMENT_COLUMNS]))
    return documents.select("id", action.alias("action"), doc.alias("doc"))


def read_documents(index: DataFrame) -> DataFrame:
    """Readable stored documents as typed rows; unreadable ones give no row.

    Readable: one JSON object with ``tmc_code`` an integer, ``location`` two decimal
    numbers joined by a comma, ``speed`` a number and ``timestamp`` a local time with
    a ``+HHMM``/``-HHMM`` offset. The window end honours that offset.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    text = F.from_json("source", schemas.SPEED_DOCUMENT_TEXT, strict)
    typed = F.from_json("source", schemas.SPEED_DOCUMENT_TYPED, strict)
    # The parsed pair passes through a one-row generator. Otherwise the optimizer
    # pushes the validity filter below the projection and re-parses the source for
    # every field the checks and the output read; a filter on generated columns stays
    # above the generator, so each source is parsed twice (loose and typed) only.
    parsed = index.select("doc_id", "indexed_at",
                          F.inline(F.array(F.struct(text.alias("t"), typed.alias("y"),
                                                    one_json_object(F.col("source")).alias("whole")))))
    end_ms = parse_offset_time_ms(F.col("t.timestamp"), DOCUMENT_TIME_PATTERN)
    code = F.col("y.tmc_code")
    readable = (F.col("t.tmc_code").rlike(INT_PATTERN) & code.between(-(2 ** 31), 2 ** 31 - 1)
                & F.col("t.location").rlike(LOCATION_PATTERN)
                & F.col("y.speed").isNotNull() & end_ms.isNotNull() & F.col("whole"))
    return (parsed.filter(F.coalesce(readable, F.lit(False)))
            .select("doc_id", "indexed_at", code.cast("int").alias("tmc_code"),
                    F.regexp_extract("t.location", LOCATION_PATTERN, 1).cast("double").alias("lat"),
                    F.regexp_extract("t.location", LOCATION_PATTERN, 2).cast("double").alias("lon"),
                    F.col("y.speed").alias("speed"),
                    F.timestamp_millis(end_ms).alias("window_end"),
                    F.col("t.location").alias("location")))


def in_time_range(df: DataFrame, start: str, end: str, column: str = "window_end") -> DataFrame:
    """Rows whose instant lies in [start, end], both inclusive (ISO text with offset)."""
    lo = F.to_timestamp(F.lit(start))
    hi = F.to_timestamp(F.lit(end))
    return df.filter(F.col(column).between(lo, hi))


def tile_map(docs: DataFrame, precision: int) -> DataFrame:
    """Per geohash cell: unweighted mean document speed, documents and mean position."""
    return (docs.withColumn("cell", geohash("lat", "lon", precision))
            .groupBy("cell")
            .agg(F.avg("speed").alias("speed"), F.count("*").alias("docs"),
                 F.avg("lat").alias("lat"), F.avg("lon").alias("lon")))


def tile_windows(docs: DataFrame, precision: int) -> DataFrame:
    """Per geohash cell and window end: mean speed, documents and distinct segments."""
    return (docs.withColumn("cell", geohash("lat", "lon", precision))
            .groupBy("cell", "window_end")
            .agg(F.avg("speed").alias("speed"), F.count("*").alias("docs"),
                 F.count_distinct("tmc_code").alias("segments")))


def duplicate_documents(docs: DataFrame) -> DataFrame:
    """(segment, window) pairs stored more than once, as replays without ids leave."""
    per_speed = (docs.groupBy("tmc_code", "window_end", "speed")
                 .agg(F.count("*").alias("copies"),
                      F.min(F.struct("indexed_at", "doc_id")).alias("first")))
    return (per_speed.groupBy("tmc_code", "window_end")
            .agg(F.sum("copies").alias("copies"), F.count("*").alias("speeds"),
                 F.min("first").alias("first"))
            .filter(F.col("copies") > 1)
            .select("tmc_code", "window_end", "copies", "speeds",
                    F.col("first.doc_id").alias("first_doc")))


def latest_documents(docs: DataFrame) -> DataFrame:
    """The stored document per (segment, window) with the latest ``indexed_at``.

    Ties go to the greatest ``doc_id``.
    """
    return (docs.groupBy("tmc_code", "window_end")
            .agg(F.max(F.struct("indexed_at", "doc_id", "speed", "location")).alias("d"))
            .select("tmc_code", "window_end", F.col("d.speed").alias("speed"),
                    F.col("d.location").alias("location")))


def hourly_before(docs: DataFrame, cutoff: str) -> DataFrame:
    """Pool documents whose window ends by ``cutoff`` (a whole hour) per segment and hour.

    The hour is the first whole one at or after the window end; the pooled document has
    the plain mean speed and the earliest location. ``docs`` counts the documents behind
    a row. Later documents stay as they are. An hour holds a few documents of a segment,
    so no group grows with the index.
    """
    end, hour = F.unix_millis("window_end"), F.lit(MS_PER_HOUR)
    old = F.col("window_end") <= F.to_timestamp(F.lit(cutoff))
    return (docs.withColumn("_end", F.when(old, F.ceil(end / hour) * hour).otherwise(end))
            .groupBy("tmc_code", "_end")
            .agg(F.min_by("location", "window_end").alias("location"), F.avg("speed").alias("speed"),
                 F.sum("docs").alias("docs"))
            .select("tmc_code", "location", "speed", utc_text("_end").alias("timestamp"), "docs"))


def reconcile(stored: DataFrame, computed: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Compare stored and recomputed window speeds: missing, extra, equal or different."""
    s = latest_documents(stored).select("tmc_code", "window_end",
                                        F.col("speed").alias("stored_speed"))
    c = computed.select("tmc_code", "window_end", F.col("speed").alias("computed_speed"))
    j = s.join(c, ["tmc_code", "window_end"], "full_outer")
    tol = F.lit(rel) * F.greatest(F.lit(1.0), F.abs("computed_speed"))
    status = (F.when(F.col("stored_speed").isNull(), "missing")
              .when(F.col("computed_speed").isNull(), "extra")
              .when(F.abs(F.col("stored_speed") - F.col("computed_speed")) <= tol, "equal")
              .otherwise("different"))
    return j.select("tmc_code", "window_end", status.alias("status"), "stored_speed",
                    "computed_speed")


def upsert(existing: DataFrame, new: DataFrame, extra=()) -> DataFrame:
    """Merge new documents into existing ones: one document per id, new ones win.

    ``existing`` and ``new`` carry ``id, tmc_code, location, speed, timestamp`` and the
    ``extra`` columns.
    """
    cols = ("id", "tmc_code", "location", "speed", "timestamp", *extra)
    n = new.select(*cols).withColumn("origin", F.lit("new"))
    kept = (existing.select(*cols).join(new.select("id"), "id", "left_anti")
            .withColumn("origin", F.lit("kept")))
    return n.unionByName(kept)
