"""Identify languages by fusing what the text, its markup, address and host say.

Four sources of evidence are combined by Bayes' rule, each as a log-likelihood per
language:

* the whole text, by a byte-trigram model fitted on a sample of the rows that declare
  each language;
* the declared language (a markup attribute or a table's own column), weighed by how
  often each declaration goes with each language over all rows;
* the suffix of the address, weighed the same way;
* the host, as a prior: its mix of languages, smoothed towards that of its domain,
  which is smoothed towards that of all rows.

The counts behind the last three are sums of text posteriors, grouped over all rows.

Rows: a text without letters, null and empty ones included, says nothing; its language
follows from the other evidence, but it is rejected. Missing declarations, suffixes and
hosts are left out of the sum. Rows that repeat an id each get a result. If no row
declares a language, every language is null and every row is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspeed.llm.common import cut_lineage, sized, slices

#: Rows, and most characters of each, that the trigram model is fitted on.
FIT_ROWS, FIT_CHARS = 4_000, 20_000
#: Rows that a language has in the fit on average, if it has so many, however rare it is.
LEAST_ROWS = 50
#: The two-letter language codes of ISO 639-1.
LANGUAGE_CODES = """
aa ab ae af ak am an ar as av ay az ba be bg bh bi bm bn bo br bs ca ce ch co cr cs cu cv cy da de dv dz ee el en eo es et eu
fa ff fi fj fo fr fy ga gd gl gn gu gv ha he hi ho hr ht hu hy hz ia id ie ig ii ik io is it iu ja jv ka kg ki kj kk kl km kn
ko kr ks ku kv kw ky la lb lg li ln lo lt lu lv mg mh mi mk ml mn mr ms mt my na nb nd ne ng nl nn no nr nv ny oc oj om or os
pa pi pl ps pt qu rm rn ro ru rw sa sc sd se sg si sk sl sm sn so sq sr ss st su sv sw ta te tg th ti tk tl tn to tr ts tt tw
ty ug uk ur uz ve vi vo wa wo xh yi yo za zh zu
"""
#: Trigrams are hashed into this many cells.
CELLS = 1 << 15
#: Neighbouring trigrams overlap, so a text counts as this share of its trigrams.
TEXT_WEIGHT = 0.3
#: Rows' worth of weight that a parent's mix has in its child's.
SMOOTHING = 5.0


def _classes() -> np.ndarray:
    """Byte classes: letters and bytes of longer characters stay, all else is a space."""
    kept = np.arange(256, dtype=np.uint32)
    letter = (kept >= 128) | ((kept >= ord("a")) & (kept <= ord("z")))
    return np.where(letter, kept, 32).astype(np.uint32)


BYTE_CLASSES = _classes()


def trigrams(text: np.ndarray) -> np.ndarray:
    """The cell of every byte trigram; those of only spaces get cell 0."""
    b = BYTE_CLASSES[text]
    cells = ((b[:-2] * 961 + b[1:-1]) * 961 + b[2:]) * np.uint32(2654435761) >> np.uint32(17)
    return np.where((b[:-2] == 32) & (b[1:-1] == 32) | (b[1:-1] == 32) & (b[2:] == 32), 0, cells | 1)


@dataclass
class TrigramModel:
    """Log-probabilities of trigram cells, one column per language."""

    languages: list[str]
    table: np.ndarray

    @classmethod
    def fit(cls, rows: Iterable[tuple[str, str]]) -> TrigramModel:
        counts: dict[str, np.ndarray] = {}
        for text, language in rows:
            own = counts.setdefault(language, np.zeros(CELLS))
            data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
            if len(data) > 2:
                own += np.bincount(trigrams(data), minlength=CELLS)
        languages = sorted(counts)
        table = np.array([counts[x] for x in languages]).reshape(-1, CELLS).T + 0.5
        table = np.log(table / table[1:].sum(axis=0))
        table[0] = 0
        return cls(languages, table.astype(np.float32))

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood of each text per language, and its number of trigrams."""
        lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
        ends = np.cumsum(pc.binary_length(lower).to_numpy(zero_copy_only=False))
        data = np.frombuffer(b"".join(t.as_buffer() for t in lower), np.uint8)
        totals, numbers = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for i, (start, end) in enumerate(zip(np.r_[0, ends[:-1]], ends)):
            for s in range(start, end - 2, 1 << 18):
                cells = trigrams(data[s:min(s + (1 << 18) + 2, end)])
                cells = cells[cells > 0]
                numbers[i] += len(cells)
                totals[i] += self.table[cells].sum(axis=0, dtype=np.float64)
        return totals, numbers


def known_code(declared: Column) -> Column:
    """The two-letter code that a declaration such as ``en`` or ``en-US`` begins with, or null.

    Web pages declare much else, which would only become more languages to tell apart.
    """
    code = F.regexp_extract(F.lower(declared), "^([a-z]{2})(?:[-_].*)?$", 1)
    return F.when(code.isin(LANGUAGE_CODES.split()), code)


def fit_model(docs: DataFrame, text: Column, declared: Column) -> TrigramModel:
    """Fit on about ``FIT_ROWS`` rows with a declared language, drawn from all of them.

    Tables are often sorted by language or source, so the first rows wouldn't do. Every
    declared language is drawn from by itself, so that a rare one is known too. The rows
    drawn are bounded if declarations are; see ``known_code``.
    """
    labelled = docs.select(text.alias("t"), declared.alias("d")).where("t is not null and d is not null")
    counts = {r.d: r["count"] for r in labelled.groupBy("d").count().collect()}  # one row per language
    part = FIT_ROWS / max(FIT_ROWS, sum(counts.values()))
    shares = {d: min(1.0, max(part, LEAST_ROWS / n)) for d, n in counts.items()}
    rows = labelled.sampleBy("d", shares, seed=3).select(F.substring("t", 1, FIT_CHARS).alias("t"), "d").collect()
    return TrigramModel.fit((r.t, r.d) for r in rows)


def _counts(scored: DataFrame, n: int, *keys: str) -> DataFrame:
    """Sums of text posteriors per key, as an array with one number per language."""
    sums = [F.sum(F.col("mix")[i]).alias(f"s{i}") for i in range(n)]
    return (scored.where(" and ".join(f"{k} is not null" for k in keys) or "true").groupBy(*keys).agg(*sums)
            .select(*keys, F.array(*[F.col(f"s{i}") for i in range(n)]).alias("counts")))


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)


def _smoothed(counts: Column, parent: Column) -> Column:
    return F.zip_with(counts, parent, lambda c, p: (c + SMOOTHING * p) / (_total(counts) + SMOOTHING))


def identify_languages(docs: DataFrame, key: str, text: Column, declared: Column | None = None,
                       host: Column | None = None, suffix: Column | None = None, least: float = 0.5,
                       model: TrigramModel | None = None) -> DataFrame:
    """The language of each row of ``docs``.

    Returns ``key``, ``language``, ``probability`` and ``accepted``: whether the text has
    letters and its language a probability of at least ``least``. A host's domain is what
    follows its first dot. ``model`` defaults to one fitted on rows with a declaration.
    """
    none = F.lit(None).cast("string")
    declared, host, suffix = (none if c is None else c.cast("string") for c in (declared, host, suffix))
    text = text.cast("string")
    model = model or fit_model(docs, text, declared)
    n = len(model.languages)
    rows = docs.select(F.col(key), text.alias("text"), F.lower(declared).alias("declared"),
                       F.lower(host).alias("host"), F.lower(suffix).alias("suffix"))
    if not n:
        return rows.select(key, none.alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))
    kept = [key, "declared", "host", "suffix"]

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores, letters = model.scores(part.column("text"))
                scores = (scores - scores.max(axis=1, keepdims=True)) * TEXT_WEIGHT
                mix = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
                each_n = pa.list_(pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in kept], pa.array(letters > 0), pa.array(list(scores), each_n), pa.array(list(mix), each_n)],
                    names=[*kept, "letters", "scores", "mix"])

    types = f"`{key}` {docs.schema[key].dataType.simpleString()}, declared string, host string, suffix string"
    scored = cut_lineage(rows.mapInArrow(each, f"{types}, letters boolean, scores array<double>, mix array<double>"))
    heard = scored.where("letters").withColumn("domain", F.expr("substring_index(host, '.', -greatest(size(split(host, '[.]')) - 1, 1))"))

    overall = (_counts(heard, n).select(F.col("counts").alias("all_counts")).first() or [None])[0]
    total = sum(x or 0.0 for x in overall)
    shares = [((x or 0.0) + 1) / (total + n) for x in overall]
    prior = F.array(*[F.lit(x) for x in shares])

    domains = _counts(heard, n, "domain").select("domain", _smoothed(F.col("counts"), prior).alias("above"))
    hosts = (_counts(heard, n, "host", "domain").join(domains, "domain")
             .select(F.col("host").alias("of_host"), _smoothed(F.col("counts"), F.col("above")).alias("host_mix")))

    def signs(column: str) -> DataFrame:
        """How likely each language is to come with each value of ``column``."""
        by = F.array(*[F.lit(total * x + SMOOTHING) for x in shares])
        counts = _counts(heard, n, column)
        return counts.select(F.col(column).alias(f"of_{column}"),
                             F.zip_with("counts", by, lambda c, b: (c + 0.01 * SMOOTHING) / b).alias(f"{column}_mix"))

    found = scored
    for column, evidence in (("host", hosts), ("declared", signs("declared")), ("suffix", signs("suffix"))):
        found = found.join(sized(cut_lineage(evidence), 50_000), F.col(column) == F.col(f"of_{column}"), "left")
    logs = F.col("scores")
    for mix, missing in ((F.col("host_mix"), prior), (F.col("declared_mix"), None), (F.col("suffix_mix"), None)):
        missing = F.array(*[F.lit(1.0)] * n) if missing is None else missing
        logs = F.zip_with(logs, F.coalesce(mix, missing), lambda a, b: a + F.log(b))
    best = F.array_max("logs")
    weight = F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best")))
    names = F.array(*[F.lit(x) for x in model.languages])
    return (found.select(key, "letters", logs.alias("logs")).withColumn("best", best)
            .select(key, F.element_at(names, F.array_position("logs", F.col("best")).cast("int")).alias("language"),
                    (1 / weight).alias("probability"), "letters")
            .select(key, "language", "probability", (F.col("letters") & (F.col("probability") >= least)).alias("accepted")))
