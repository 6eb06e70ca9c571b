"""A plain Python reading of the snapshot ingest rules, for checking the Spark jobs."""

from __future__ import annotations

import json
import re

from roadspeed.functions.timefmt import OFFSET_TIME_PATTERN

_TIME = re.compile(OFFSET_TIME_PATTERN)


def _text(v):
    """A JSON scalar as the text a reader sees: strings as is, numbers as written."""
    if v is None or isinstance(v, (dict, list)):
        return None if v is None else json.dumps(v, separators=(",", ":"))
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else repr(v)


def _number_text_ok(v) -> bool:
    if v is None or isinstance(v, (dict, list, bool)):
        return False
    try:
        float(v)
        return True
    except (TypeError, ValueError):
        return False


def _time_ok(pbt) -> bool:
    import datetime
    m = _TIME.match(pbt or "")
    if not m:
        return False
    try:
        datetime.date.fromisoformat(m.group(1))
    except ValueError:
        return False
    return int(m.group(2)) < 24 and int(m.group(3)) < 60 and int(m.group(4)) < 60


def check(row, known: set[str]):
    """(reason or None, events) of one snapshot row (a dict)."""
    if row["http_status"] != 200 or row["body"] is None:
        return "fetch", 0
    try:
        doc = json.loads(row["body"], parse_float=lambda s: s, parse_int=lambda s: s)
    except ValueError:
        return "parse", 0
    if not isinstance(doc, dict):
        return "parse", 0
    rws = doc.get("RWS")
    if not isinstance(rws, list):
        return "structure", 0
    items = []
    for r in rws:
        if not isinstance(r, dict) or not isinstance(r.get("RW"), list):
            return "structure", 0
        for w in r["RW"]:
            if not isinstance(w, dict) or w.get("mid") is None or w.get("PBT") is None \
                    or not isinstance(w.get("FIS"), list):
                return "structure", 0
            for f in w["FIS"]:
                if not isinstance(f, dict) or not isinstance(f.get("FI"), list):
                    return "structure", 0
                for i in f["FI"]:
                    tmc = i.get("TMC") if isinstance(i, dict) else None
                    if not isinstance(tmc, dict) or tmc.get("PC") is None:
                        return "structure", 0
                    items.append((w["PBT"], _text(tmc["PC"]), i.get("CF")))
    for r in rws:
        for w in r["RW"]:
            if not _time_ok(_text(w["PBT"])):
                return "time", 0
    events = 0
    for _, pc, cf in items:
        if pc in known:
            if not isinstance(cf, list):
                return "reading", 0
            for c in cf:
                if not isinstance(c, dict) or not _number_text_ok(c.get("SP")):
                    return "reading", 0
            events += len(cf)
    return None, events


def _offset_ms(pbt: str) -> int:
    import calendar
    m = _TIME.match(pbt)
    local = calendar.timegm(tuple(int(x) for x in m.group(1).split("-"))
                            + (int(m.group(2)), int(m.group(3)), int(m.group(4))))
    off = m.group(5)
    if off == "Z":
        seconds = 0
    else:
        digits = off[1:].replace(":", "")
        seconds = int(digits[:2]) * 3600 + (int(digits[2:4]) * 60 if len(digits) > 2 else 0)
        seconds *= -1 if off[0] == "-" else 1
    return (local - seconds) * 1000


def walk(row):
    """Roadways and items of a valid snapshot body, in body order."""
    doc = json.loads(row["body"], parse_float=lambda s: s, parse_int=lambda s: s)
    roadways, items = [], []
    for r in doc["RWS"]:
        for w in r["RW"]:
            roadways.append((_text(w["mid"]), _offset_ms(_text(w["PBT"]))))
            for f in w["FIS"]:
                for i in f["FI"]:
                    items.append((_text(w["mid"]), _offset_ms(_text(w["PBT"])),
                                  _text(i["TMC"]["PC"]), i.get("CF")))
    return roadways, items


def events(row, dimension: dict):
    """Typed events of a valid snapshot in body order: (mid, ms, lon, lat, speed, code)."""
    out = []
    for mid, ms, pc, cf in walk(row)[1]:
        if pc in dimension:
            lat, lon = dimension[pc]
            for c in cf:
                out.append((mid, ms, lon, lat, float(_text(c["SP"])), int(pc)))
    return out
