"""Judge captured addresses by the block lists that were in force when they were fetched.

List entries are dated: an address pattern is added at one time and may be removed at
another. Consecutive changes of a pattern become validity intervals, and an as-of join
finds the entries that were active at each capture's fetch time. A pattern is a domain
(``example.com``, which also covers its subdomains) or a domain with the start of a
path (``example.com/ads``, up to a slash).

To match without comparing every capture with every entry, a capture is looked up under
each domain suffix of its host and each leading part of its path. Intervals are cut at
the borders of fixed periods, and captures join within their period, so neither a
pattern with a long history nor a busy host meets more than it has to.

Rows: a null or unreadable address or a null time is never blocked. Entries without
pattern or time are left out; of several changes of a pattern at one time, an addition
wins. Rows that repeat are judged alike. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadspeed.llm.common import cut_lineage, sized

#: Seconds of a period; shorter ones cut long histories finer and copy long intervals more.
PERIOD = 90 * 86400
FAR = "timestamp'9999-01-01 00:00:00'"


def normal_pattern(pattern: Column) -> Column:
    """Lower-case domain without ``www.``, with the path if there is one (``www.com`` stays)."""
    plain = F.regexp_replace(F.trim(pattern), r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[wW]{3}\.(?=[^./]+\.[^./]))?", "")
    domain = F.lower(F.rtrim(F.substring_index(plain, "/", 1), F.lit(".")))
    return F.rtrim(F.concat(domain, F.regexp_extract(plain, "(/.*)$", 1)), F.lit("/"))


def intervals(entries: DataFrame) -> DataFrame:
    """(``pattern``, ``category``, ``since``, ``until``) from dated changes.

    ``entries`` has ``pattern``, ``category``, ``changed_at`` (TIMESTAMP) and ``listed``
    (BOOLEAN: added or removed). ``until`` is exclusive.
    """
    changes = (entries.select(normal_pattern(F.col("pattern")).alias("pattern"), "category", "changed_at", "listed")
               .where("pattern != '' and changed_at is not null")
               .groupBy("pattern", "category", "changed_at").agg(F.max("listed").alias("listed")))
    by_time = Window.partitionBy("pattern", "category").orderBy("changed_at")
    return (changes.withColumn("until", F.coalesce(F.lead("changed_at").over(by_time), F.expr(FAR))).where("listed")
            .select("pattern", "category", F.col("changed_at").alias("since"), "until"))


def lookup_keys(url: Column, most_labels: int, most_steps: int) -> Column:
    """Every pattern that could cover an address: domain suffixes, each with path starts.

    Patterns have at most ``most_labels`` in their domain and ``most_steps`` in all
    between slashes, so longer ones needn't be looked up.
    """
    address = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]+)(?::[0-9]*)?([^?#]*)"
    # A bracketed IPv6 address has no dots, so it is one label.
    host = F.rtrim(F.lower(F.regexp_extract(url, address, 1)), F.lit("."))
    labels, steps = F.split(host, r"\."), F.split(F.rtrim(F.regexp_extract(url, address, 2), F.lit("/")), "/")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels))),
                           lambda i: F.array_join(F.slice(labels, -i, i), "."))
    # The first part of a path is empty, so the first start is the bare domain.
    starts = F.transform(F.sequence(F.lit(1), F.least(F.size(steps), F.lit(most_steps))),
                         lambda i: F.array_join(F.slice(steps, F.lit(1), i), "/"))
    return F.when(host != "", F.flatten(F.transform(suffixes, lambda s: F.transform(starts, lambda p: F.concat(s, p)))))


def judge_captures(captures: DataFrame, entries: DataFrame, period: int = PERIOD) -> DataFrame:
    """Each capture (``url``, ``fetched_at`` and more) with the entries active at the time.

    Adds ``blocked`` and ``matches``, an array of (``category``, ``pattern``) in order;
    input columns of these names are replaced.
    """
    captures = captures.drop("blocked", "matches")
    addresses = captures.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()

    def slot(time: Column) -> Column:
        return F.floor(F.unix_timestamp(time) / period)

    listed = cut_lineage(intervals(entries))
    steps = F.split("pattern", "/")
    longest = listed.agg(F.max(F.size(F.split(steps[0], r"\."))).alias("labels"), F.max(F.size(steps)).alias("steps")).first()
    keys = lookup_keys(F.col("url"), longest.labels or 1, longest.steps or 1)
    keyed = addresses.select("url", "fetched_at", slot(F.col("fetched_at")).alias("slot"), F.explode(keys).alias("pattern"))
    # Only periods with captures matter, which bounds the copies of an open interval.
    span = addresses.agg(F.min("fetched_at").alias("low"), F.max("fetched_at").alias("high")).first()
    low, high = (slot(F.lit(t)) if t else F.lit(0).cast("long") for t in span)
    first, last = F.greatest(slot(F.col("since")), low), F.least(slot(F.col("until")), high)
    active = cut_lineage(listed.where(first <= last)
                         .withColumn("slot", F.explode(F.sequence(first, last))))
    found = (keyed.join(sized(active, 50_000), ["pattern", "slot"])
             .where("fetched_at >= since and fetched_at < until")
             .groupBy("url", "fetched_at")
             .agg(F.sort_array(F.collect_set(F.struct("category", "pattern"))).alias("matches"))
             .select(F.col("url").alias("__url"), F.col("fetched_at").alias("__at"), "matches"))
    joined = captures.join(found, (F.col("url") == F.col("__url")) & (F.col("fetched_at") == F.col("__at")), "left")
    return joined.drop("__url", "__at").withColumn("blocked", F.col("matches").isNotNull())
