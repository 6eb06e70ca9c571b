"""An event log on shared storage as a stream of messages, read by position.

Like a message broker's source it takes neither a schema nor a path, only options, and its
progress is the next offset of every log partition. So a job that runs on it runs on a
broker too, when the caller names that format instead.

    spark.dataSource.register(EventLog)
    spark.readStream.format("event_log").option("log", folder).load()
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

COLUMNS = {"partition": pa.int32(), "offset": pa.int64(), "timestamp": pa.timestamp("us", "UTC"), "value": pa.binary()}


@dataclass
class Stretch(InputPartition):
    """The messages from offset ``first`` to before ``end`` in one row group of a file."""

    path: str
    group: int
    first: int
    end: int


class EventLog(DataSource):
    """Messages of the log in the folder that option ``log`` names.

    Its parquet files, at any depth, have columns ``partition``, ``offset``, ``log_time`` and
    ``value``, with messages of one log partition in each row group.
    """

    @classmethod
    def name(cls) -> str:
        return "event_log"

    def schema(self) -> str:
        return "partition int, offset long, timestamp timestamp, value binary"

    def streamReader(self, schema) -> EventLogReader:
        return EventLogReader(self.options["log"])


class EventLogReader(DataSourceStreamReader):
    def __init__(self, log: str):
        self.log = log if "://" in log else log.removeprefix("file:")
        self.known: dict[str, list[tuple[int, int, int]]] = {}

    def _files(self) -> dict[str, list[tuple[int, int, int]]]:
        """Partition, least and greatest offset of every row group, from the files' footers."""
        files, root = fs.FileSystem.from_uri(self.log)
        for file in files.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True)):
            below = file.path[len(root):].split("/")
            if not file.path.endswith(".parquet") or file.path in self.known or any(p.startswith(("_", ".")) for p in below):
                continue
            footer = pq.read_metadata(file.path, filesystem=files)
            at = {footer.schema.column(i).path: i for i in range(footer.num_columns)}
            groups = [footer.row_group(i) for i in range(footer.num_row_groups)]
            ranges = [[group.column(at[c]).statistics for c in ("partition", "offset")] for group in groups]
            if any(p.min != p.max for p, _ in ranges):
                raise ValueError(f"{file.path} mixes log partitions in a row group")
            self.known[file.path] = [(p.min, o.min, o.max) for p, o in ranges]
        return self.known

    def initialOffset(self) -> dict:
        return {}  # the earliest message of every partition

    def latestOffset(self) -> dict:
        ends: dict[str, int] = {}
        for partition, _, last in (r for ranges in self._files().values() for r in ranges):
            ends[str(partition)] = max(last + 1, ends.get(str(partition), 0))
        return dict(sorted(ends.items()))

    def partitions(self, start: dict, end: dict) -> list[Stretch]:
        return [Stretch(path, group, max(first, start.get(str(partition), 0)), min(last + 1, end.get(str(partition), 0)))
                for path, ranges in self._files().items() for group, (partition, first, last) in enumerate(ranges)
                if last >= start.get(str(partition), 0) and first < end.get(str(partition), 0)]

    def read(self, partition: Stretch) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(self.log)
        names = ["partition", "offset", "log_time", "value"]
        with files.open_input_file(partition.path) as file:
            for batch in pq.ParquetFile(file).iter_batches(row_groups=[partition.group], columns=names):
                offset = batch.column("offset")
                own = batch.filter(pc.and_(pc.greater_equal(offset, partition.first), pc.less(offset, partition.end)))
                yield pa.RecordBatch.from_arrays([own.column(n).cast(t) for n, t in zip(names, COLUMNS.values())], names=list(COLUMNS))
