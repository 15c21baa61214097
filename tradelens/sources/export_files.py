"""A folder of customs-export workbooks as a Spark data source, for batches and streams.

After ``register(spark)``, ``spark.read.format("customs_exports").load(folder)``
gives the typed rows of all accepted workbooks under the folder, and
``readStream`` those of workbooks that arrive. Planning lists the folder only:
filters on ``export_id`` choose files by their names, so no other file is opened.
A workbook cannot be split; small ones share a task.

An export's id is the number that ends its file name (``lines_0042.xlsx`` is
export 42). Other names give a negative id that depends on the name alone.
A workbook that is corrupt or lacks a column has no rows; ``xlsx.workbook_check``
tells why.
"""

from __future__ import annotations

import operator
import re
import sys
from bisect import bisect_right
from hashlib import sha256
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceStreamReader, EqualTo, GreaterThan, GreaterThanOrEqual, In, InputPartition, LessThan,
    LessThanOrEqual,
)

from tradelens.sources.xlsx import CHUNK_ROWS, DATA_SCHEMA, decode_workbook

# Executors receive the source by value, so workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "customs_exports"
SCHEMA = "export_id bigint, " + DATA_SCHEMA
_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string()}
_TESTS = {EqualTo: operator.eq, GreaterThan: operator.gt, GreaterThanOrEqual: operator.ge, LessThan: operator.lt,
          LessThanOrEqual: operator.le, In: lambda value, among: value in among}


def export_id(path: str) -> int:
    """The number at the end of the file's name, else a negative one made from the name."""
    name = path.rsplit("/", 1)[-1]
    digits = re.search(r"([0-9]{1,18})\.xlsx$", name)
    return int(digits[1]) if digits else -1 - int.from_bytes(sha256(name.encode()).digest()[:7])


def id_ranges(ids) -> list[list[int]]:
    """The ids as ascending [first, last] ranges without gaps."""
    ranges = []
    for number in sorted(set(ids)):
        if ranges and ranges[-1][1] == number - 1:
            ranges[-1][1] = number
        else:
            ranges.append([number, number])
    return ranges


def in_ranges(number: int, ranges: list[list[int]]) -> bool:
    at = bisect_right(ranges, number, key=lambda r: r[0])
    return at > 0 and number <= ranges[at - 1][1]


class _Folder:
    """The workbooks under a folder: listing them, sharing them out to tasks and reading them."""

    def __init__(self, options):
        self.path = re.sub(r"^file:(//)?(?=/)", "", options["path"])
        self.task_bytes = int(options.get("taskBytes", 32 << 20))

    def files(self) -> list[tuple[int, str, int]]:
        """(export id, path, size) of every workbook, in order."""
        storage, root = FileSystem.from_uri(self.path)
        return sorted((export_id(f.path), f.path, f.size) for f in storage.get_file_info(FileSelector(root, recursive=True))
                      if f.type == FileType.File and f.path.endswith(".xlsx"))

    def shares(self, files) -> list[InputPartition]:
        """Files in groups of at most ``taskBytes``; a larger file is a group of its own."""
        groups, room = [], -1
        for number, path, size in files:
            if size > room:
                groups.append([])
                room = self.task_bytes
            groups[-1].append((number, path))
            room -= size
        return [InputPartition(group) for group in groups]

    def rows(self, share: InputPartition):
        storage, _ = FileSystem.from_uri(self.path)
        schema = pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in map(str.split, SCHEMA.split(", "))])
        for number, path in share.value or ():
            with storage.open_input_file(path) as file:
                _, records = decode_workbook(file.read())
            while chunk := [{"export_id": number} | record for record in islice(records, CHUNK_ROWS)]:
                yield pa.RecordBatch.from_pylist(chunk, schema)


class _Batch(DataSourceReader):
    def __init__(self, folder: _Folder):
        self.folder, self.tests = folder, []

    def pushFilters(self, filters):
        for f in filters:
            if type(f) in _TESTS and f.attribute == ("export_id",):
                self.tests.append((_TESTS[type(f)], f.value))
            else:
                yield f

    def partitions(self):
        chosen = [file for file in self.folder.files() if all(test(file[0], value) for test, value in self.tests)]
        return self.folder.shares(chosen) or [InputPartition(None)]

    def read(self, partition):
        return self.folder.rows(partition)


class _Stream(DataSourceStreamReader):
    """Reads each export once. An offset holds the ids present, as ranges, so late and low ids are found too."""

    def __init__(self, folder: _Folder):
        self.folder = folder

    def initialOffset(self):
        return {"ids": []}

    def latestOffset(self):
        return {"ids": id_ranges(number for number, _, _ in self.folder.files())}

    def partitions(self, start, end):
        return self.folder.shares(file for file in self.folder.files()
                                  if in_ranges(file[0], end["ids"]) and not in_ranges(file[0], start["ids"])) or [InputPartition(None)]

    def read(self, partition):
        return self.folder.rows(partition)


class ExportFiles(DataSource):
    """The data source; options are ``path`` and ``taskBytes``, the bytes of workbooks that one task reads."""

    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return _Batch(_Folder(self.options))

    def streamReader(self, schema):
        return _Stream(_Folder(self.options))


def register(spark: SparkSession) -> None:
    """Make the format known to the session and let Spark hand filters to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ExportFiles)
