"""Snapshot metadata that tracks the Parquet files belonging to each table."""

import json
from collections.abc import Mapping, Sequence, Set
from dataclasses import asdict, dataclass, field, replace
from functools import cache, partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.database import DELETED, Database, Layout, ColumnRange, Upsert
from hearthlake.operators.frames import create_empty_df, union_all
from hearthlake.operators.ordering import top_n_per_group
from hearthlake.schema import FOREIGN_KEYS, ForeignKey
from hearthlake.sources.partitions import Partitioning

PATCH_NUMBER_COLUMN = "_patch"
FILE_COLUMN = "_file"


@dataclass(frozen=True)
class Part:
    """The data files added to a table by a single write.

    Attributes:
        files: Active files under ``path`` after a partial rewrite, or None if all are active.
        summaries: Path to the per-file column summaries, if statistics are enabled.
    """

    path: str
    files: Sequence[str] | None = None
    summaries: str | None = None


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read table in which the latest ``patches`` row per ``key`` overrides ``parts``.

    Attributes:
        statistics: Path to the table-level statistics, if the layout enables them.
    """

    ddl: str
    parts: Sequence[Part] = ()
    patches: Sequence[str] = ()
    key: Sequence[str] = ()
    layout: Layout = Layout()
    statistics: str | None = None

    @property
    def partitioning(self) -> Partitioning | None:
        column = self.layout.partition_by
        return Partitioning.of(self.ddl, column) if column else None

    def read(
        self, spark: SparkSession, column_range: ColumnRange | None = None
    ) -> DataFrame:
        """Read the table with patches applied, pruning partitions outside ``column_range``."""
        df = self.scan(spark, column_range)
        return self.pending_upsert(spark).applied_to(df) if self.patches else df

    def scan(
        self,
        spark: SparkSession,
        column_range: ColumnRange | None = None,
        with_file: bool = False,
    ) -> DataFrame:
        """Read the parts without patches, optionally adding the file URL as ``FILE_COLUMN``."""
        if not self.parts:
            return create_empty_df(
                spark, f"{self.ddl}, {FILE_COLUMN} string" if with_file else self.ddl
            )
        columns = ["*", f"_metadata.file_path AS {FILE_COLUMN}"] if with_file else ["*"]
        partitioning = self.partitioning
        ddl = f"{self.ddl}, {partitioning.ddl}" if partitioning else self.ddl

        # Spark's partition discovery supports only one base path per read.
        unpartitioned_paths = [
            part.path for part in self.parts if not (partitioning or part.files)
        ]
        scans = (
            [spark.read.schema(ddl).parquet(*unpartitioned_paths)]
            if unpartitioned_paths
            else []
        )
        for part in self.parts:
            if partitioning or part.files:
                reader = spark.read.schema(ddl).option("basePath", part.path)
                scans.append(reader.parquet(*part.files or [part.path]))
        df = union_all(scan.selectExpr(*columns) for scan in scans)
        return partitioning.pruned(df, column_range) if partitioning else df

    def pending_upsert(self, spark: SparkSession) -> Upsert:
        """Merge all patches into one upsert, keeping the latest row per key."""
        patch_ddl = f"{self.ddl}, {DELETED} boolean, {PATCH_NUMBER_COLUMN} int"
        patches_df = spark.read.schema(patch_ddl).parquet(*self.patches)
        latest_df = top_n_per_group(patches_df, self.key, [F.desc(PATCH_NUMBER_COLUMN)])
        return Upsert(latest_df.drop(PATCH_NUMBER_COLUMN), self.key)

    def files(self, spark: SparkSession) -> set[str]:
        """Return the data file paths of all parts, normalized to match ``file_path``."""
        return {
            unquote(url).replace(":///", ":/", 1)
            for url in self.scan(spark).inputFiles()
        }

    def split(
        self, spark: SparkSession, selected_files: Set[str]
    ) -> tuple["StoredTable", "StoredTable"]:
        """Split into one table with ``selected_files`` and one with the remaining files."""
        selected_parts = []
        remaining_parts = []
        missing_files = set(selected_files)
        for part in self.parts:
            files = replace(self, parts=[part]).files(spark)
            for target, subset in (
                (selected_parts, files & selected_files),
                (remaining_parts, files - selected_files),
            ):
                if subset:
                    target.append(
                        part if subset == files else replace(part, files=sorted(subset))
                    )
            missing_files -= files
        if missing_files:
            raise FileNotFoundError(
                f"{min(missing_files)} is no longer part of its table"
            )
        return replace(self, parts=selected_parts), replace(self, parts=remaining_parts)

    @classmethod
    def from_fields(cls, fields: dict) -> "StoredTable":
        parts = [Part(**part) for part in fields["parts"]]
        return cls(**fields | {"parts": parts, "layout": Layout(**fields["layout"])})


def file_path() -> Column:
    """Decode the URL in ``FILE_COLUMN`` into a path that Spark can read."""
    return F.url_decode(F.replace(FILE_COLUMN, F.lit("+"), F.lit("%2B"))).alias(
        FILE_COLUMN
    )


@dataclass(frozen=True)
class Manifest:
    """A snapshot of the tables after a step, along with the step's arguments and results."""

    tables: Mapping[str, StoredTable]
    counters: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
    arguments: Mapping[str, str] = field(default_factory=dict)
    outcomes: StoredTable | None = None
    rows_affected: int | None = None

    def database(self, spark: SparkSession) -> Database:
        loaders = {
            name: cache(partial(table.read, spark))
            for name, table in self.tables.items()
        }
        return Database(spark, loaders, self.counters, self.foreign_keys)

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=1)

    @classmethod
    def from_json(cls, text: str) -> "Manifest":
        fields = json.loads(text)
        tables = fields["tables"]
        fields["tables"] = {
            name: StoredTable.from_fields(table) for name, table in tables.items()
        }
        fields["foreign_keys"] = [ForeignKey(**fk) for fk in fields["foreign_keys"]]
        fields["outcomes"] = fields["outcomes"] and StoredTable.from_fields(
            fields["outcomes"]
        )
        return cls(**fields)
