"""Write a step's changes to a single table, at a cost proportional to the size of the change.

Inserts only append files. Updates and deletes use copy-on-write: they find the affected files by
reading only the columns needed to match rows, then rewrite those files. All others are reused.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.database import Edit, Layout, Upsert, apply_edits
from hearthlake.operators.frames import get_schema_ddl, estimate_input_bytes, union_all
from hearthlake.sources import statistics
from hearthlake.sources.manifest import (
    FILE_COLUMN,
    PATCH_NUMBER_COLUMN,
    Part,
    StoredTable,
    file_path,
)
from hearthlake.sources.scratch import write_unmarked


class TableWriter:
    """Applies changes to ``table`` (None for a new table), writing new files under ``folder``.

    Existing files are never modified. Call ``finish`` to get the updated table metadata.
    """

    def __init__(self, spark: SparkSession, folder: str, table: StoredTable | None):
        self._spark = spark
        self._paths = (f"{folder}/{index}" for index in count(1))
        self._before = self._table = table or StoredTable("")

    def replace(self, rows: DataFrame, layout: Layout | None = None) -> None:
        self._table = StoredTable(
            get_schema_ddl(rows), layout=layout or self._table.layout
        )
        self._add(rows)

    def append(self, rows: DataFrame) -> None:
        # Compact patches first so they cannot override a new row with the same key.
        self._fold_patches()
        self._table = replace(self._table, ddl=self._table.ddl or get_schema_ddl(rows))
        self._add(rows)

    def upsert(self, upsert: Upsert, max_patches: int) -> None:
        """Write the upsert as a patch if possible, otherwise rewrite the affected files.

        Patching requires the default layout and fewer than ``max_patches`` existing patches, all
        on the same key as the upsert.
        """
        table, key = self._table, list(upsert.key)
        can_patch = len(table.patches) < max_patches and (
            not table.patches or list(table.key) == key
        )
        if not table.parts:
            self.append(upsert.live_rows)
        elif can_patch and table.layout == Layout():
            path = next(self._paths)
            patch_number = F.lit(len(table.patches))
            write_unmarked(
                upsert.flagged_rows.withColumn(PATCH_NUMBER_COLUMN, patch_number), path
            )
            self._table = replace(table, patches=[*table.patches, path], key=key)
        else:
            self.rewrite([upsert])

    def rewrite(self, edits: Sequence[Edit | Upsert]) -> None:
        """Apply ``edits`` by replacing the affected files with new ones."""
        self._fold_patches()
        affected_files = self._touched_files(edits)
        if affected_files or any(isinstance(edit, Upsert) for edit in edits):
            affected_table, self._table = self._table.split(self._spark, affected_files)
            self._add(apply_edits(affected_table.scan(self._spark), edits))

    def finish(self, max_parts: int) -> StoredTable:
        """Compact the table if it exceeds ``max_parts``, refresh its statistics and return it."""
        if len(self._table.parts) > max_parts:
            self._merge_small_parts()
        if self._table.layout.statistics and self._table != self._before:
            self._refresh_statistics()
        return self._table

    def _touched_files(self, edits: Sequence[Edit | Upsert]) -> set[str]:
        """Return the paths of the files containing rows matched by ``edits``.

        The collected result is no larger than the file listing Spark builds for any table scan.
        """
        df = self._table.scan(self._spark, with_file=True)
        files_df = union_all(edit.touched(df).select(FILE_COLUMN) for edit in edits)
        # For a single-file table, stop at the first matching row.
        files_df = (
            files_df.limit(1) if len(df.inputFiles()) == 1 else files_df.distinct()
        )
        return {path for (path,) in files_df.select(file_path()).collect()}

    def _add(self, rows: DataFrame) -> None:
        path = next(self._paths)
        partitioning = self._table.partitioning
        (partitioning.write if partitioning else write_unmarked)(rows, path)
        self._table = replace(self._table, parts=[*self._table.parts, Part(path)])

    def _scan(self, parts: Sequence[Part], with_file: bool = False) -> DataFrame:
        return replace(self._table, parts=parts).scan(self._spark, with_file=with_file)

    def _fold_patches(self) -> None:
        if self._table.patches:
            pending_upsert = self._table.pending_upsert(self._spark)
            self._table = replace(self._table, patches=(), key=())
            self.rewrite([pending_upsert])

    def _merge_small_parts(self) -> None:
        """Compact the smaller half of the parts into one, which avoids rewriting large parts."""
        parts = sorted(
            self._table.parts, key=lambda part: estimate_input_bytes(self._scan([part]))
        )
        num_to_compact = len(parts) // 2 + 1
        self._table = replace(self._table, parts=parts[num_to_compact:])
        self._add(self._scan(parts[:num_to_compact]))

    def _refresh_statistics(self) -> None:
        """Summarize new files and update statistics, incrementally if no files were removed."""
        spark, previous_table = self._spark, self._before
        parts = [
            part if part.summaries else self._summarized(part)
            for part in self._table.parts
        ]
        is_incremental = previous_table.statistics and all(
            part in parts for part in previous_table.parts
        )
        summaries = (
            [statistics.read_merged_summaries(spark, previous_table)]
            if is_incremental
            else []
        )
        for part in parts:
            if not (is_incremental and part in previous_table.parts):
                summaries.append(statistics.read_part_summaries(spark, part))
        path = next(self._paths)
        write_unmarked(statistics.merge(spark, summaries, self._scan([]).columns), path)
        self._table = replace(self._table, parts=parts, statistics=path)

    def _summarized(self, part: Part) -> Part:
        path = next(self._paths)
        write_unmarked(
            statistics.summarize_files(self._scan([part], with_file=True)), path
        )
        return replace(part, summaries=path)
