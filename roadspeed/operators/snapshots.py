"""Landed traffic-flow snapshots: parse, validate, flatten and turn into speed events.

A snapshot body nests ``RWS[].RW[].FIS[].FI[].CF[]``: roadway messages (``RW``) carry
an id (``mid``) and a publish time (``PBT``); flow items (``FI``) carry a segment code
(``TMC.PC``) and speed entries (``CF[].SP``). Bodies are parsed once with an explicit
schema that keeps only those paths; the ingest rules are checked per row with
higher-order functions, so no rule needs a shuffle. Only the segment lookup joins,
against the dimension; callers pass it through ``segments.sized_broadcast`` once so
that a count proves it small before it is broadcast.

Rules, in order (the first broken one names the reason):

* ``fetch``: HTTP status not 200 or no body;
* ``parse``: the body is not one JSON object;
* ``structure``: ``RWS`` missing or not an array; an ``RWS`` entry without an ``RW``
  array; an ``RW`` without ``mid``, ``PBT`` or an ``FIS`` array; an ``FIS`` entry
  without an ``FI`` array; an ``FI`` without ``TMC.PC``. ``mid``, ``PBT`` and ``PC``
  must be strings or numbers;
* ``time``: a ``PBT`` not of the form ``yyyy-MM-dd'T'HH:mm:ss`` plus ``Z``, ``+HHMM``,
  ``+HH:MM`` or ``+HH``;
* ``reading``: an item of a known segment without a ``CF`` array, or with a ``CF``
  entry whose ``SP`` is not a number or numeric text. Unknown segments need no ``CF``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspeed import schemas
from roadspeed.functions.text import one_json_object
from roadspeed.functions.timefmt import parse_offset_time_ms
from roadspeed.operators.readings import order_key
from roadspeed.operators.segments import sized_broadcast

# A number as JSON or plain text writes it; casts alone also take NaN, Infinity and 30d.
NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

REASONS = ("fetch", "parse", "structure", "time", "reading")

# The four values that are read as text, with a number or with another non-text value.
NUMBER_VALUE = r'"(mid|PBT|PC|SP)"(\s*:\s*)(-?[0-9][0-9.eE+-]*)'
OTHER_VALUE = r'"(mid|PBT|PC|SP)"(\s*:\s*[tf\[{])'

# Up to this many known codes, a body's doubtful items are checked against one list.
CODE_LIST_ROWS = 100_000


def _any(arr: Column, pred) -> Column:
    return F.coalesce(F.exists(arr, pred), F.lit(False))


def _items(arr: Column, fn) -> Column:
    """``fn`` over each element; a missing array counts as empty."""
    return F.coalesce(F.transform(arr, fn), F.array())


def _flat(arr: Column, fn) -> Column:
    return F.flatten(_items(arr, lambda e: F.coalesce(fn(e), F.array())))


def flow_items(rws: Column) -> Column:
    """All ``FI`` items of a body in body order, with their roadway's ``mid``/``PBT``."""
    return _flat(rws, lambda r: _flat(r["RW"], lambda w: _flat(w["FIS"], lambda f: _items(
        f["FI"], lambda i: F.struct(w["mid"].alias("mid"), w["PBT"].alias("pbt"),
                                    i["TMC"]["PC"].alias("pc"), i["CF"].alias("cf"))))))


def speed_entries(rws: Column) -> Column:
    """All ``CF`` entries of a body in body order, with their item and roadway fields."""
    return _flat(flow_items(rws), lambda i: _items(
        i["cf"], lambda c: F.struct(i["mid"].alias("mid"), i["pbt"].alias("pbt"),
                                    i["pc"].alias("pc"), c["SP"].alias("sp"))))


def _structure_broken(rws: Column) -> Column:
    return rws.isNull() | _any(rws, lambda r: r["RW"].isNull() | _any(
        r["RW"], lambda w: w["mid"].isNull() | w["PBT"].isNull() | w["FIS"].isNull() | _any(
            w["FIS"], lambda f: f["FI"].isNull() | _any(
                f["FI"], lambda i: i["TMC"]["PC"].isNull()))))


def _time_broken(rws: Column) -> Column:
    return _any(rws, lambda r: _any(r["RW"], lambda w: parse_offset_time_ms(w["PBT"]).isNull()))


def _cf_broken(cf: Column) -> Column:
    """A ``CF`` array that is missing, or holds an entry without a numeric ``SP``."""
    return cf.isNull() | _any(cf, lambda c: c.isNull() | ~F.coalesce(c["SP"].rlike(NUMBER), F.lit(False)))


def _number_texts(body: Column) -> Column:
    """``body`` with quotes around numbers that are read as text, so ``20.50`` stays so."""
    return F.regexp_replace(body, NUMBER_VALUE, '"$1"$2"$3"')


def parse_bodies(snapshots: DataFrame) -> DataFrame:
    """Parse bodies and check the rules that need no lookup.

    Adds ``rws`` (the parsed array) and ``pre_reason``: the first broken rule among
    fetch, parse, structure and time, or null. The raw body is dropped here, so later
    steps carry only the parsed paths.
    """
    fetched = (F.col("http_status") == 200) & F.col("body").isNotNull()
    is_object = one_json_object(F.col("body"))
    # Truth values, arrays and objects in the place of a text count as missing.
    texts = F.regexp_replace(_number_texts(F.col("body")), OTHER_VALUE, '"no $1"$2')
    # The parse result passes through a one-row generator: filters on the checks
    # below stay above it, so the optimizer cannot push them down and re-parse the
    # body once per field they read.
    parsed = snapshots.select(
        "snapshot_id", "fetched_at", "source_file",
        F.inline(F.array(F.struct(
            fetched.alias("_fetched"), F.when(fetched, is_object).alias("_object"),
            F.when(fetched, F.from_json(texts, schemas.FLOW_BODY)["RWS"]).alias("rws")))))
    rws = F.col("rws")
    reason = (F.when(~F.col("_fetched"), "fetch")
              .when(~F.col("_object"), "parse")
              .when(_structure_broken(rws), "structure")
              .when(_time_broken(rws), "time"))
    return parsed.withColumn("pre_reason", reason).drop("_fetched", "_object")


def _segment_codes(segments: DataFrame) -> DataFrame:
    return segments.select(F.col("pc").alias("_pc"), F.lit(True).alias("_known"))


def check_snapshots(parsed: DataFrame, segments: DataFrame) -> DataFrame:
    """One row per snapshot: validity, reason and counts of roadways, items and events.

    Items are looked up in ``segments`` (codes compared as exact text); ``events`` is
    the number of speed entries of known items, 0 for an invalid snapshot.
    """
    items = parsed.select(
        "snapshot_id", "fetched_at", "source_file", "pre_reason",
        F.when(F.col("pre_reason").isNull(),
               F.aggregate("rws", F.lit(0).cast("long"),
                           lambda acc, r: acc + F.size(r["RW"]))).alias("roadways"),
        F.explode_outer(F.when(F.col("pre_reason").isNull(), flow_items(F.col("rws"))))
        .alias("item"))
    looked_up = items.join(_segment_codes(segments), F.col("item.pc") == F.col("_pc"), "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    per = (looked_up.groupBy("snapshot_id", "fetched_at", "source_file", "pre_reason", "roadways")
           .agg(F.count("item").alias("items"),
                F.count_if(known).alias("known"),
                F.sum(F.when(known, F.size("item.cf"))).alias("entries"),
                F.max(known & _cf_broken(F.col("item.cf"))).alias("_reading")))
    reason = F.coalesce(F.col("pre_reason"),
                        F.when(F.coalesce(F.col("_reading"), F.lit(False)), F.lit("reading")))
    return per.select(
        "snapshot_id", "fetched_at", "source_file", reason.alias("reason"),
        reason.isNull().alias("valid"),
        F.coalesce("roadways", F.lit(0)).cast("long").alias("roadways"), "items", "known",
        F.when(reason.isNull(), F.coalesce("entries", F.lit(0))).otherwise(0).cast("long")
        .alias("events"))


def reading_failures(parsed: DataFrame, segments: DataFrame) -> DataFrame:
    """Ids of snapshots that pass every other rule but break the reading rule.

    Items with a broken ``CF`` are picked out before the lookup, so only that (rare)
    subset meets the dimension.
    """
    bad = (parsed.filter(F.col("pre_reason").isNull())
           .select("snapshot_id", F.explode(flow_items(F.col("rws"))).alias("item"))
           .filter(_cf_broken(F.col("item.cf"))))
    return (bad.join(_segment_codes(segments), F.col("item.pc") == F.col("_pc"), "left_semi")
            .select("snapshot_id").distinct())


def valid_parsed(parsed: DataFrame, segments: DataFrame) -> DataFrame:
    """Parsed snapshots that break no rule.

    The codes of items with a broken ``CF`` are compared with the list of known codes
    inside the row, so no body is shuffled. A dimension too large for one list is joined.
    """
    codes = segments.select("pc")
    if codes.limit(CODE_LIST_ROWS + 1).count() <= CODE_LIST_ROWS:
        doubtful = F.transform(F.filter(flow_items(F.col("rws")), lambda i: _cf_broken(i["cf"])), lambda i: i["pc"])
        known = codes.agg(F.collect_set("pc")).scalar()
        return parsed.filter(F.col("pre_reason").isNull() & ~F.coalesce(F.arrays_overlap(doubtful, known), F.lit(False)))
    return (parsed.filter(F.col("pre_reason").isNull())
            .join(reading_failures(parsed, segments), "snapshot_id", "left_anti"))


def flatten_entries(snapshots: DataFrame) -> DataFrame:
    """One row per speed entry of every body that is a JSON object with an ``RWS`` array.

    No other rule applies, whatever the HTTP status. Numbers stay as written.
    """
    rws = F.from_json(_number_texts(F.col("body")), schemas.FLOW_BODY)["RWS"]
    parsed = snapshots.select("snapshot_id", F.inline(F.array(F.struct(
        one_json_object(F.col("body")).alias("_object"), rws.alias("rws")))))
    return (parsed.filter("_object and rws is not null").select("snapshot_id", F.explode(speed_entries(F.col("rws"))).alias("e"))
            .select("snapshot_id", "e.mid", "e.pbt", "e.pc", "e.sp"))


def events_of(valid: DataFrame, segments: DataFrame) -> DataFrame:
    """Typed speed events of valid snapshots, with their position in body order.

    ``order`` ranks events by snapshot id, then by place in the body.
    """
    seg = segments.select(F.col("pc").alias("_pc"), "pc", "lat", "lon")
    entries = valid.select("snapshot_id", F.posexplode(speed_entries(F.col("rws")))
                           .alias("pos", "e"))
    return (entries.join(seg, F.col("e.pc") == F.col("_pc"), "inner")
            .select("snapshot_id", F.col("e.mid").alias("mid"),
                    parse_offset_time_ms(F.col("e.pbt")).alias("timestamp"), "lon", "lat",
                    F.col("e.sp").try_cast("double").alias("speed"),
                    F.col("e.pc").try_cast("int").alias("tmc_code"), "pc",
                    order_key("snapshot_id", "pos").alias("order")))


def events_as_of(valid: DataFrame, locations: DataFrame) -> DataFrame:
    """Typed speed events with the coordinates in force when they were published.

    ``locations`` holds all versions of each code. A code's versions travel as one
    sorted list, so every entry meets its code once and picks the last version that
    is not later than its own time; entries before the first version are left out.
    """
    history = (locations.filter("pc is not null and version is not null")
               .groupBy(F.col("pc").alias("_pc"))
               .agg(F.sort_array(F.collect_set(F.struct("version", "lat", "lon")), asc=False).alias("_versions")))
    entries = (valid.select("snapshot_id", F.explode(speed_entries(F.col("rws"))).alias("e"))
               .withColumn("timestamp", parse_offset_time_ms(F.col("e.pbt"))))
    in_force = F.filter("_versions", lambda v: v["version"] <= F.col("timestamp"))
    return (entries.join(sized_broadcast(history), F.col("e.pc") == F.col("_pc"))
            .withColumn("v", F.get(in_force, F.lit(0))).filter("v is not null")
            .select("snapshot_id", F.col("e.mid").alias("mid"), "timestamp", "v.lon", "v.lat",
                    F.col("e.sp").try_cast("double").alias("speed"),
                    F.col("e.pc").try_cast("int").alias("tmc_code"), "v.version"))


def unmatched_items(valid: DataFrame, locations: DataFrame) -> DataFrame:
    """Codes of valid snapshots' items that no dimension row holds, with counts."""
    codes = locations.select(F.col("pc").alias("_pc")).distinct()
    items = valid.select("snapshot_id", F.explode(flow_items(F.col("rws"))).alias("item"))
    return (items.join(codes, F.col("item.pc") == F.col("_pc"), "left_anti")
            .groupBy(F.col("item.pc").alias("pc"))
            .agg(F.count("*").alias("items"), F.count_distinct("snapshot_id").alias("snapshots")))


def publish_lag(valid: DataFrame) -> DataFrame:
    """Per roadway message of valid snapshots: publish instant and delay to the fetch."""
    rws = valid.select("snapshot_id", "fetched_at",
                       F.explode(_flat(F.col("rws"), lambda r: _items(
                           r["RW"], lambda w: F.struct(w["mid"].alias("mid"),
                                                       w["PBT"].alias("pbt"))))).alias("w"))
    published_ms = parse_offset_time_ms(F.col("w.pbt"))
    return rws.select("snapshot_id", F.col("w.mid").alias("mid"),
                      F.timestamp_millis(published_ms).alias("published"),
                      ((F.unix_micros("fetched_at") - published_ms * 1000) / 1e6).alias("lag_s"))


def repeated_bodies(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose body repeats an earlier one (by fetch time, then id) unchanged.

    Bodies are grouped by a SHA-256 digest and their length, so the shuffle carries
    48 bytes per snapshot instead of the body. The first copy per body is found with
    a hash aggregate (map-side combined, so even a body repeated many times is reduced
    early) and joined back.
    """
    ok = snapshots.filter((F.col("http_status") == 200) & F.col("body").isNotNull())
    keyed = ok.select("snapshot_id", "fetched_at",
                      F.sha2("body", 256).alias("_h"), F.length("body").alias("_n"),
                      F.unix_micros("fetched_at").alias("_us"))
    keyed = keyed.withColumn("_k", order_key("_us", "snapshot_id"))
    first = (keyed.groupBy("_h", "_n")
             .agg(F.min("_k").alias("_k0"), F.min_by("snapshot_id", "_k").alias("first_id"),
                  F.min_by("_us", "_k").alias("_us0")))
    return (keyed.join(first, ["_h", "_n"]).filter(F.col("_k") > F.col("_k0"))
            .select("snapshot_id", "first_id",
                    ((F.col("_us") - F.col("_us0")) / 1e6).alias("gap_s")))
