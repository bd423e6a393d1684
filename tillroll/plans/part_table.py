"""A stored Parquet table whose parts are replaced one by one.

Every write goes to a new folder. A small index, written last, names the
folders that hold each part, and readers follow the newest complete index. So a
write that fails changes nothing, readers never lose the files they read, and a
merge writes only the parts it names. Superseded folders stay until the table's
owner removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tillroll.session import list_dirs, path_exists

_INDEX = "schema string, parts array<struct<part: string, folder: string>>"


@dataclass
class PartTable:
    """``part`` names the column by which rows are dealt into parts. It is given
    with the rows to store, never null, and not returned."""

    spark: SparkSession
    root: str
    part: str

    def _index(self) -> Row | None:
        complete = [n for n in list_dirs(self.spark, f"{self.root}/index")
                    if path_exists(self.spark, f"{self.root}/index/{n}/_SUCCESS")]
        return self.spark.read.schema(_INDEX).json(f"{self.root}/index/{max(complete)}").first() if complete else None

    def exists(self) -> bool:
        return self._index() is not None

    def parts(self) -> set[str]:
        """The parts that hold rows."""
        index = self._index()
        return {p.part for p in index.parts} if index else set()

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """The rows of the named parts, or of all."""
        index = self._index()
        if index is None:
            raise ValueError(f"no table is stored in {self.root}")
        schema = StructType.fromJson(json.loads(index.schema))
        folders = [f"{self.root}/data/{p.folder}" for p in index.parts if parts is None or p.part in parts]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def replace(self, rows: DataFrame, parts: Collection[str] | None = None) -> None:
        """Store ``rows`` in place of the named parts, or of the whole table.
        The rows may be read from the parts that they replace. Of two writers at
        the same time, the later one fails."""
        index = self._index()
        number = 1 + max(map(int, list_dirs(self.spark, f"{self.root}/index")), default=0)
        kept = [] if parts is None or index is None else [p for p in index.parts if p.part not in parts]
        folder = uuid.uuid4().hex
        rows.hint("rebalance", self.part).write.partitionBy(self.part).parquet(f"{self.root}/data/{folder}")
        new = [(name.split("=", 1)[1], f"{folder}/{name}")
               for name in list_dirs(self.spark, f"{self.root}/data/{folder}") if "=" in name]
        self._point_to(number, rows.drop(self.part).schema.json(), [*kept, *new])

    def add(self, rows: DataFrame) -> None:
        """Store ``rows`` beside those already there."""
        self.replace(rows, parts=())

    def _point_to(self, number: int, schema: str, parts: list) -> None:
        (self.spark.createDataFrame([(schema, parts)], _INDEX).coalesce(1)
         .write.json(f"{self.root}/index/{number:012d}"))


@dataclass
class TableGroup:
    """Several stored tables that change together.

    Writes inside ``change()`` are seen there at once and by everyone else only when it
    ends, by one new index that names the folders of all tables. A run that fails
    midway leaves every table as it was.
    """

    spark: SparkSession
    root: str
    _written: dict[str, Row] | None = field(default=None, repr=False)

    def table(self, name: str, part: str) -> PartTable:
        return _GroupedTable(self.spark, self.root, part, name, self)

    def _stored(self) -> PartTable:
        return PartTable(self.spark, f"{self.root}/tables", "table")

    def indexes(self) -> dict[str, Row]:
        if self._written is not None:
            return self._written
        stored = self._stored()
        return {row.table_name: row for row in stored.read().collect()} if stored.exists() else {}

    @contextmanager
    def change(self) -> Iterator[None]:
        before = self.indexes()
        self._written = dict(before)
        try:
            yield
            if self._written != before:
                self._stored().replace(self.spark.createDataFrame(
                    [("all", *row) for row in self._written.values()], f"table string, table_name string, {_INDEX}"))
        finally:
            self._written = None


@dataclass
class _GroupedTable(PartTable):
    name: str
    group: TableGroup

    def _index(self) -> Row | None:
        return self.group.indexes().get(self.name)

    def _point_to(self, number: int, schema: str, parts: list) -> None:
        if self.group._written is None:
            raise ValueError("tables of a group are written inside change()")
        self.group._written[self.name] = Row(table_name=self.name, schema=schema, parts=[
            Row(part=part, folder=folder) for part, folder in parts])
