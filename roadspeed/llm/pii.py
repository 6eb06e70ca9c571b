"""Find personal data in whole texts: exact patterns, and a skip-chain CRF for the rest.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. They
miss what is written unusually: a phone number whose second mention lacks the country
code, or two card numbers with only a space between them. A conditional random field
labels those. Its nodes are the words with a digit or an at sign. Words that follow each
other share a potential, and so do distant words that are the same once punctuation is
set aside, or numbers with the same last digits; these skip links carry a label from one
mention to the next. Loopy message
passing spreads the labels over a document, with the words of pattern matches held
fixed. The weights are fitted by pseudo-likelihood on a bounded sample of documents,
labelled by the patterns, with the prior belief that similar words share their label.

Pattern matches are always kept as they are. A word labelled by the field becomes a
span of its own or joins its neighbours' span, never overlapping a pattern match.

Rows: null and empty texts have no spans. Rows that repeat a ``doc_id`` are searched
each. Columns other than ``doc_id`` and ``text`` play no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspeed.llm.common import slices

KINDS = ("email", "ip", "card", "phone")
#: Most documents, and most characters of each, that weights are fitted on.
FIT_DOCS, FIT_CHARS = 2_000, 20_000
#: Least probability of a label for a span beyond the patterns.
LEAST = 0.9

#: Numbers are similar if they end with the same digits, as many as this if they have them.
ENDING = 7

#: Log-potential that two similar words have one label, before any data is seen, and how
#: strongly that holds against the data. Few documents repeat a number in another form, so a
#: sample alone would not teach it.
AGREEMENT, SKIP_DECAY = 8.0, 0.01

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARK = re.compile("[0-9@]")
WORD = re.compile(r"\S+")
EDGES = ".,;:!?*#%$&\"'<>[]{}|/\\=_~`^"


def luhn(digits: str) -> bool:
    """The check sum of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return len(parts) == 4 and all(len(p) < 4 and int(p or 0) <= 255 for p in parts)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 16 <= len(digits) <= 19 and luhn(digits)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of all pattern matches, by kind and start."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    found += [(1, *m.span()) for m in IP.finditer(text) if _is_ip(m[0])]
    found += [(2, *m.span()) for m in CARD.finditer(text) if _is_card(m[0])]
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def features(word: str) -> list[float]:
    """What a word looks like, apart from its surroundings."""
    n, plain = len(_digits(word)), all(c in "0123456789+-(). " for c in word)
    local, at, domain = word.partition("@")
    parts = word.split(".")
    return [1.0, n < 4, 4 <= n < 8, 8 <= n < 16, n > 19, plain, plain and 7 <= n < 16, plain and word[0] in "+(",
            bool(at), bool(local and "." in domain.strip(".")),
            len(parts) == 4 and all(p.isascii() and p.isdigit() for p in parts) and _is_ip(word),
            plain and _is_card(word)]


@dataclass
class Graph:
    """The words of one text that carry digits or at signs, and their links."""

    spans: np.ndarray  # start, end
    looks: np.ndarray
    labels: np.ndarray  # of pattern matches: kind number + 1, else 0
    chain: np.ndarray  # pairs of neighbours
    skip: np.ndarray  # pairs of equal or similar words

    @classmethod
    def of(cls, text: str, known: list[tuple[int, int, int]]) -> Graph | None:
        spans, looks, chain, skip, last = [], [], [], [], {}
        before = -1
        for number, match in enumerate(WORD.finditer(text)):
            if not MARK.search(match[0]):
                continue
            word = match[0].strip(EDGES)
            if not word:
                continue
            start = match.start() + match[0].index(word)
            node = len(spans)
            if before == number - 1 and node:
                chain.append((node - 1, node))
            before = number
            same = word.lower() if "@" in word or any(c.isalpha() for c in word) else _digits(word)[-ENDING:]
            if len(same) >= 4:
                if same in last:
                    skip.append((last[same], node))
                last[same] = node
            spans.append((start, start + len(word)))
            looks.append(features(word))
        if not spans:
            return None
        at, labels = np.array(spans), np.zeros(len(spans), int)
        for kind, start, end in known:
            labels[np.searchsorted(at[:, 1], start, "right"):np.searchsorted(at[:, 0], end)] = kind + 1
        return cls(at, np.array(looks, float), labels, np.array(chain, int).reshape(-1, 2), np.array(skip, int).reshape(-1, 2))


@dataclass
class SkipChain:
    """Weights of words' looks, and log-potentials of neighbours and of equal words."""

    looks: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def fit(cls, graphs: list[Graph], steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> SkipChain:
        """Maximize each label's likelihood given its word's looks and linked labels."""
        n = len(KINDS) + 1
        width = len(features("0"))
        looks = np.concatenate([np.empty((0, width)), *[g.looks for g in graphs]])
        labels = np.concatenate([np.empty(0, int), *[g.labels for g in graphs]])
        shifts = np.cumsum([0, *[len(g.labels) for g in graphs]])
        pairs = {k: np.concatenate([np.empty((0, 2), int), *[getattr(g, k) + s for g, s in zip(graphs, shifts)]]) for k in ("chain", "skip")}
        one = np.eye(n)[labels]
        # A word that looks like a find but is in no match may be one that the patterns missed.
        sure = (labels > 0) | ~looks[:, [7, 10, 11]].any(axis=1)
        # So may one that is similar to a find: from it, skip links would learn to have no effect.
        a, b = pairs["skip"].T
        sure[a[(labels[a] == 0) & (labels[b] > 0)]] = sure[b[(labels[b] == 0) & (labels[a] > 0)]] = False
        near = {k: (np.zeros_like(one), np.zeros_like(one)) for k in pairs}
        for k, p in pairs.items():
            np.add.at(near[k][0], p[:, 1], one[p[:, 0]])  # labels before
            np.add.at(near[k][1], p[:, 0], one[p[:, 1]])  # labels after
        expected = [np.zeros((width, n)), np.zeros((n, n)), AGREEMENT * np.eye(n)]
        weights = [w.copy() for w in expected]
        means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for step in range(1, steps + 1 if len(labels) else 1):
            logits = looks @ weights[0]
            for (before, after), w in zip(near.values(), weights[1:]):
                logits += before @ w + after @ w.T
            logits -= logits.max(axis=1, keepdims=True)
            chance = np.exp(logits)
            off = (one - chance / chance.sum(axis=1, keepdims=True)) * sure[:, None] / len(labels)
            slopes = [looks.T @ off, *[before.T @ off + (after.T @ off).T for before, after in near.values()]]
            slopes[2] = (slopes[2] + slopes[2].T) / 2  # equal words have no order
            for i, (w, g) in enumerate(zip(weights, slopes)):
                g = g - (decay, decay, SKIP_DECAY)[i] * (w - expected[i])
                means[i], squares[i] = 0.9 * means[i] + 0.1 * g, 0.99 * squares[i] + 0.01 * g * g
                w += rate * (means[i] / (1 - 0.9 ** step)) / (np.sqrt(squares[i] / (1 - 0.99 ** step)) + 1e-8)
        return cls(*weights)

    def marginals(self, graph: Graph, rounds: int = 30) -> np.ndarray:
        """Label probabilities of every word, by loopy sum-product message passing."""
        own = graph.looks @ self.looks
        # An address without its at sign, or its four numbers, is none, however alike to one it is.
        own[graph.looks[:, 8] == 0, 1] = own[graph.looks[:, 10] == 0, 2] = -50
        fixed = graph.labels > 0
        own[fixed] = np.where(np.eye(own.shape[1], dtype=bool)[graph.labels[fixed]], 0, -50)
        source = np.concatenate([graph.chain[:, 0], graph.skip[:, 0], graph.chain[:, 1], graph.skip[:, 1]])
        target = np.roll(source, len(source) // 2)
        if len(source):
            sizes = len(graph.chain), len(graph.skip)
            tables = np.repeat(np.stack([self.chain, self.skip, self.chain.T, self.skip.T]), sizes * 2, axis=0)
            sent = np.zeros((len(source), own.shape[1]))
            back = np.roll(np.arange(len(source)), len(source) // 2)
            for _ in range(rounds):
                belief = own.copy()
                np.add.at(belief, target, sent)
                out = (belief[source] - sent[back])[:, :, None] + tables
                top = out.max(axis=1, keepdims=True)
                new = np.log(np.exp(out - top).sum(axis=1)) + top[:, 0]
                new = 0.5 * sent + 0.5 * (new - new.max(axis=1, keepdims=True))
                still = np.abs(new - sent).max() < 1e-3
                sent = new
                if still:
                    break
            own = own.copy()
            np.add.at(own, target, sent)
        chance = np.exp(own - own.max(axis=1, keepdims=True))
        return chance / chance.sum(axis=1, keepdims=True)

    def spans(self, text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Further spans that the field finds beside the ``known`` pattern matches."""
        graph = Graph.of(text, known)
        if graph is None or (graph.labels > 0).all():
            return []
        chance = self.marginals(graph)
        kind = np.where((graph.labels == 0) & (chance.max(axis=1) >= LEAST), chance.argmax(axis=1), 0)
        found: list[tuple[int, int, int]] = []
        for i in np.flatnonzero(kind):
            label, start, end = int(kind[i]) - 1, *graph.spans[i].tolist()
            most = {"phone": 15, "card": 19}.get(KINDS[label], 0)
            if found and found[-1][0] == label and not text[found[-1][2]:start].strip() and \
                    len(_digits(text[found[-1][1]:end])) <= most:
                start = found.pop()[1]
            found.append((label, start, end))
        return found


def fit_field(docs: DataFrame) -> SkipChain:
    """Fit the field on at most ``FIT_DOCS`` documents that hold a digit or an at sign.

    They are drawn from the whole table, whose first rows may be of one source.
    """
    marked = (docs.select(F.substring(F.col("text").cast("string"), 1, FIT_CHARS).alias("t"))
              .where(F.col("t").rlike(MARK.pattern)))
    rows = marked.sample(min(1.0, 0.9 * FIT_DOCS / max(1, marked.count())), seed=3).limit(FIT_DOCS).collect()
    return SkipChain.fit([g for r in rows if (g := Graph.of(r.t, pattern_spans(r.t)))])


def find_personal_data(docs: DataFrame, field: SkipChain | None = None) -> DataFrame:
    """(``doc_id``, ``spans``) for every row of ``docs``.

    A span has ``kind``, ``start`` and ``end`` in code points (end exclusive) and
    ``pattern``, false if the field found it. Spans are ordered by kind and start.
    """
    field = field or fit_field(docs)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.bool_())])

    def search(text: str | None) -> list[dict]:
        if not text or not MARK.search(text):
            return []
        known = pattern_spans(text)
        both = [(*s, True) for s in known] + [(*s, False) for s in field.spans(text, known)]
        return [{"kind": KINDS[k], "start": s, "end": e, "pattern": p} for k, s, e, p in sorted(both)]

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                spans = [search(t.as_py()) for t in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, pa.list_(span))], names=["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(each, "doc_id long, spans array<struct<kind:string,start:int,end:int,pattern:boolean>>")
