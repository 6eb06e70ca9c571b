"""Binary event records: the layout byte for byte, round trips and failure kinds."""

import struct

import pyarrow as pa
import pytest
from hypothesis import strategies as st

from conftest import data_dir
from roadspeed.operators import messages
from roadspeed.sources.tables import read_table


def zigzag_varint(v: int) -> bytes:
    u = (v << 1) ^ (v >> 63) if v < 0 else v << 1
    u &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = u & 0x7F
        u >>= 7
        if u:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def reference_encode(mid, ts, lon, lat, speed, code) -> bytes:
    raw = mid.encode("utf-8")
    return (zigzag_varint(len(raw)) + raw + zigzag_varint(ts) + struct.pack("<ddd", lon, lat, speed)
            + zigzag_varint(code))


def reference_decode(value):
    """A plain sequential decoder: (fields, None) or (None, reason)."""
    if value is None:
        return None, "null"
    if len(value) == 0:
        return None, "empty"
    pos = 0

    def varint(max_bytes, last_max):
        nonlocal pos
        result = 0
        for j in range(max_bytes):
            if pos >= len(value):
                raise EOFError
            b = value[pos]
            if j == max_bytes - 1 and b > last_max:
                raise ValueError
            pos += 1
            result |= (b & 0x7F) << (7 * j)
            if b < 0x80:
                return (result >> 1) ^ -(result & 1)
        raise ValueError

    try:
        n = varint(10, 1)
        if n < 0:
            raise ValueError
        if pos + n > len(value):
            raise EOFError
        mid_raw = value[pos:pos + n]
        pos += n
        ts = varint(10, 1)
        if pos + 24 > len(value):
            raise EOFError
        lon, lat, speed = struct.unpack("<ddd", value[pos:pos + 24])
        pos += 24
        code = varint(5, 0x0F)
        if not -(2 ** 31) <= code < 2 ** 31:
            raise ValueError
        if pos != len(value):
            return None, "trailing"
        mid = mid_raw.decode("utf-8")
    except EOFError:
        return None, "truncated"
    except (ValueError, UnicodeDecodeError):
        return None, "invalid"
    return (mid, ts, lon, lat, speed, code), None


events = st.tuples(st.text(max_size=40), st.integers(-2 ** 63, 2 ** 63 - 1),
                   st.floats(allow_nan=False), st.floats(allow_nan=False),
                   st.floats(allow_nan=False), st.integers(-2 ** 31, 2 ** 31 - 1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_decode_matches_reference(spark, folder):
    log = read_table(spark, data_dir(folder), "speed_log")
    got = {r["seq"]: r for r in messages.decode_messages(log).collect()}
    rows = log.select("seq", "value").collect()
    assert len(got) == len(rows)
    for r in rows:
        want, reason = reference_decode(None if r["value"] is None else bytes(r["value"]))
        g = got[r["seq"]]
        assert g["reason"] == reason
        if want is not None:
            assert (g["mid"], g["timestamp"], g["lon"], g["lat"], g["speed"], g["tmc_code"]) == want


# The event record as an Avro schema: the record layout is Avro's binary encoding of it.
EVENT_AVRO_SCHEMA = """{"type": "record", "name": "SpeedEvent", "fields": [
  {"name": "mid", "type": "string"}, {"name": "timestamp", "type": "long"},
  {"name": "lon", "type": "double"}, {"name": "lat", "type": "double"},
  {"name": "speed", "type": "double"}, {"name": "tmc_code", "type": "int"}]}"""
