"""Event log records: encode events to binary values and decode them back.

Spark has no built-in for this record layout here, so the codec runs on Arrow batches
through ``mapInArrow``: Spark still partitions the rows, pipelines the step with the
scan, and retries failed tasks; only the byte work happens in numpy.
"""

from __future__ import annotations


import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadspeed.functions import wirecodec
from roadspeed.schemas import EVENT, EVENT_FIELDS


# The batch functions travel with each task by value, so executors need only numpy
# and pyarrow, not this package installed.
cloudpickle.register_pickle_by_value(wirecodec)

# Failure labels indexed by decode status; OK maps to null.
REASON_LABELS = pa.array([None if k == wirecodec.OK else wirecodec.REASONS[k]
                          for k in range(len(wirecodec.REASONS) + 1)], pa.string())


def _passthrough_fields(df: DataFrame, keep) -> list[T.StructField]:
    return [df.schema[name] for name in keep]


def encode_events(events: DataFrame, keep=("seq",)) -> DataFrame:
    """``keep`` columns plus ``value``: the binary record of each (non-null) event."""
    keep = tuple(keep)
    cols = [*keep, *EVENT_FIELDS]
    out_schema = T.StructType([*_passthrough_fields(events, keep),
                               T.StructField("value", T.BinaryType())])

    def encode_batches(batches):
        for batch in batches:
            value = wirecodec.encode(*(batch.column(name) for name in EVENT_FIELDS))
            arrays = [batch.column(name) for name in keep] + [value]
            yield pa.RecordBatch.from_arrays(arrays, names=[*keep, "value"])

    typed = events.select(*keep, *[F.col(f.name).cast(f.dataType) for f in EVENT.fields])
    return typed.select(*cols).mapInArrow(encode_batches, out_schema)


def decode_messages(log: DataFrame, keep=("seq", "partition", "offset", "log_time")) -> DataFrame:
    """``keep`` columns, the six event fields, ``reason`` and ``bytes`` per record.

    ``reason`` is null for a record that decodes exactly; otherwise one of ``null``,
    ``empty``, ``truncated``, ``trailing`` or ``invalid`` and the fields are null.
    ``bytes`` is the value's length (null for a null value).
    """
    keep = tuple(keep)
    out_schema = T.StructType([*_passthrough_fields(log, keep), *EVENT.fields,
                               T.StructField("reason", T.StringType()),
                               T.StructField("bytes", T.IntegerType())])
    names = [f.name for f in out_schema.fields]

    def decode_batches(batches):
        for batch in batches:
            value = batch.column("value")
            status, fields = wirecodec.decode(value)
            reason = REASON_LABELS.take(pa.array(status))
            size = pc.binary_length(value).cast(pa.int32())
            arrays = [batch.column(name) for name in keep] + \
                     [fields[name] for name in EVENT_FIELDS] + [reason, size]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    inputs = list(keep) + ([] if "value" in keep else ["value"])
    return log.select(*inputs).mapInArrow(decode_batches, out_schema)


def decoded_events(log: DataFrame, keep=("seq", "partition", "offset", "log_time")) -> DataFrame:
    """Records that decode exactly, as typed events with the ``keep`` columns."""
    return (decode_messages(log, keep).filter(F.col("reason").isNull())
            .drop("reason", "bytes"))


def undecodable(log: DataFrame) -> DataFrame:
    """Records that do not decode, with the kind of failure and their length."""
    return (decode_messages(log, ("seq", "partition", "offset"))
            .filter(F.col("reason").isNotNull())
            .select("seq", "partition", "offset", "reason", "bytes"))


def events_tsv(events: DataFrame) -> DataFrame:
    """``seq`` and the tab-separated text line of each event in wire field order."""
    from roadspeed.functions.text import double_text
    line = F.concat_ws("\t", F.col("mid"), F.col("timestamp").cast("string"),
                       double_text("lon"), double_text("lat"), double_text("speed"),
                       F.col("tmc_code").cast("string"))
    return events.select("seq", line.alias("line"))


