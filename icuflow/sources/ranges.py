"""Tables stored in ranges of their id, so that a new version writes only the ranges that change.

Each version adds a folder with the ranges it wrote. A ledger of one row names
the folder that holds each range, and is replaced last: until then readers see
the version before, and a write that fails leaves nothing behind that is read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from icuflow.sources.store import TableStore

ROWS_PER_RANGE = 2_000_000
LARGEST_WIDTH = 2**62
RANGE = "_range"
LEDGER = "source string, width bigint, folders map<string,string>, merged array<string>"


@dataclass(frozen=True)
class Ledger:
    """What a version consists of.

    ``source`` tells which base the table was built from, ``width`` how many ids
    a range spans, ``folders`` where each range is stored, and ``merged`` which
    batches went in.
    """

    source: str
    width: int
    folders: dict[str, str]
    merged: frozenset[str]


class RangedTable:
    """One table of a store, kept in ranges of the whole-number column ``key``; rows without a key have a range of their own."""

    def __init__(self, store: TableStore, layer: str, name: str, key: str, schema: T.StructType):
        self.store, self.layer, self.name, self.key, self.schema = store, layer, name, key, schema

    def ledger(self) -> Ledger | None:
        """The current version's ledger; None before the first version."""
        if not self.store.exists(self.layer, self.name):
            return None
        row = self.store.read(self.layer, self.name).first()
        return Ledger(row.source, row.width, row.folders, frozenset(row.merged))

    def new_ledger(self, source: str, rows: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> Ledger:
        """An empty ledger whose ranges hold about ``rows_per_range`` of ``rows`` if their ids are spread evenly."""
        least, most, count = rows.agg(F.min(self.key), F.max(self.key), F.count(self.key)).first()
        width = (most - least + 1) * rows_per_range // count + 1 if count else rows_per_range
        return Ledger(source, min(width, LARGEST_WIDTH), {}, frozenset())

    def range_of(self, ledger: Ledger) -> Column:
        return F.coalesce(F.expr(f"string({self.key} div {ledger.width}L)"), F.lit("none"))

    def touched(self, ledger: Ledger, rows: DataFrame) -> list[str]:
        """Names of the ranges that ``rows`` fall into."""
        return [name for (name,) in rows.select(self.range_of(ledger)).distinct().collect()]

    def read(self, ledger: Ledger, ranges: list[str] | None = None) -> DataFrame:
        """The stored rows of all ranges, or of the given ones."""
        names = ledger.folders if ranges is None else [name for name in ranges if name in ledger.folders]
        paths = [f"{ledger.folders[name]}/{RANGE}={name}" for name in names]
        spark = self.store.spark
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, ledger: Ledger, replaced: list[str], merged: frozenset[str]) -> Ledger:
        """Stores ``rows`` in place of the ``replaced`` ranges and makes the result the current version.

        Spark's rebalancing splits a range with very many rows over several
        tasks and joins small ones.
        """
        folder = self.store.next_path(self.layer, f"{self.name}_ranges")
        ranged = rows.withColumn(RANGE, self.range_of(ledger))
        ranged.hint("rebalance", F.col(RANGE)).write.partitionBy(RANGE).parquet(folder)
        written = [name.removeprefix(f"{RANGE}=") for name in self.store.folders(folder) if name.startswith(f"{RANGE}=")]
        folders = {name: path for name, path in ledger.folders.items() if name not in replaced}
        new = Ledger(ledger.source, ledger.width, folders | dict.fromkeys(written, folder), ledger.merged | merged)
        row = (new.source, new.width, new.folders, sorted(new.merged))
        self.store.replace(self.store.spark.createDataFrame([row], LEDGER), self.layer, self.name)
        return new
