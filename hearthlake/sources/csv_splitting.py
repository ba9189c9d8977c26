"""Split large CSV files into records in parallel, supporting multiline quoted fields.

A task that starts mid-file cannot tell whether it is inside a quoted field. However, each line is a
transition of the quote state, and composing transitions is associative. Each block of lines is
therefore reduced to one transition, and a prefix scan over the blocks gives each its initial state.

For well-formed CSV, a transition is the parity of the line's quotes. It is evaluated for both input
states, ``if_closed`` and ``if_open``, so that a stray quote in an unquoted field is ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from hearthlake.operators.frames import union_all
from hearthlake.sources.scratch import materialize

_OPEN_QUOTE_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)

_BLOCK = ["file", "start"]


def split_records(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Return each record's raw text in a ``record`` column, excluding headers and empty lines.

    Blocks with multiline records are shuffled once; other blocks are not shuffled. An unterminated
    quote turns the rest of its file into a single record.
    """
    text = F.col("value")
    has_quote = F.col("value").contains('"')
    # Materialize the lines because Spark may split the files differently on each read.
    lines = materialize(
        spark.read.text(list(files), lineSep="\n").select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("line"),
            text.alias("record"),
            (has_quote & text.rlike(_ENDS_IN_QUOTES_PATTERN)).alias("if_closed"),
            (
                ~has_quote | F.concat(F.lit('"'), text).rlike(_ENDS_IN_QUOTES_PATTERN)
            ).alias("if_open"),
        )
    )
    # The block summary is small enough to broadcast: one row per input split.
    block_lines = lines.join(F.broadcast(materialize(_summarize_blocks(lines))), _BLOCK)
    block_lines = block_lines.withColumn(
        "is_header", F.expr("start = 0 AND line = first_line")
    )
    records = union_all(
        [
            block_lines.filter("is_plain"),
            _join_lines(block_lines.filter("NOT is_plain")),
        ]
    )
    record = F.regexp_replace("record", r"\r\z", "").alias("record")
    return records.filter(~F.col("is_header") & ~F.col("record").isin("", "\r")).select(
        record
    )


def _compose_state_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose each state transition with all preceding transitions in ``window``.

    A transition preserves, toggles or sets the state. The result is the last value set (or the
    initial state if there is none), inverted once for each subsequent toggle.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    if_closed = F.col("if_closed")
    if_open = F.col("if_open")
    toggle_parity = F.col("odd")
    with_parity = transitions.withColumn(
        "odd", F.count_if(if_closed & ~if_open).over(running_window) % 2 == 1
    )
    base_state = F.last(
        F.when(if_closed == if_open, if_closed != toggle_parity), ignorenulls=True
    ).over(running_window)
    return with_parity.withColumns(
        {
            "if_closed": F.coalesce(base_state, F.lit(False)) != toggle_parity,
            "if_open": F.coalesce(base_state, F.lit(True)) != toggle_parity,
        }
    )


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Return one metadata row per block, used to assign each record to the block it starts in.

    If ``starts_open`` is true, the block's lines up to and including ``first_close`` belong to the
    earlier block identified by ``owner``.
    """
    state_changes = lines.filter("if_closed OR NOT if_open").drop("record")
    transitions = _compose_state_transitions(
        state_changes, Window.partitionBy(*_BLOCK).orderBy("line")
    )

    def get_final_state(state_col: str, default: bool) -> Column:
        last_state = F.max_by(
            state_col, F.when(F.col(state_col).isNotNull(), F.col("line"))
        )
        return F.coalesce(last_state, F.lit(default)).alias(state_col)

    blocks = union_all([lines.select(*_BLOCK, "line"), transitions]).groupBy(*_BLOCK)
    blocks = blocks.agg(
        F.min("line").alias("first_line"),
        F.min(F.when(~F.col("if_open"), F.col("line"))).alias("first_close"),
        F.count_if("if_closed").alias("openings"),
        get_final_state("if_closed", default=False),
        get_final_state("if_open", default=True),
    )
    file_window = Window.partitionBy("file").orderBy("start")
    starts_open = F.lag("if_closed", default=False).over(file_window)
    candidate_owner = F.expr(
        "if(NOT starts_open OR first_close IS NOT NULL, start, NULL)"
    )
    owner = F.max(candidate_owner).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_plain = F.expr("NOT starts_open AND openings = 0").alias("is_plain")
    return (
        _compose_state_transitions(blocks, file_window)
        .withColumn("starts_open", starts_open)
        .select(
            *_BLOCK,
            "first_line",
            "first_close",
            "starts_open",
            owner.alias("owner"),
            is_plain,
        )
    )


def _join_lines(lines: DataFrame) -> DataFrame:
    is_continuation = F.expr("starts_open AND coalesce(line <= first_close, true)")
    assigned_lines = lines.withColumn(
        "owner", F.when(is_continuation, F.col("owner")).otherwise(F.col("start"))
    )
    line_window = Window.partitionBy("file", "owner").orderBy("start", "line")
    preceding_window = line_window.rowsBetween(Window.unboundedPreceding, -1)
    record_index = F.count_if(~F.col("if_closed")).over(preceding_window)
    numbered = _compose_state_transitions(assigned_lines, line_window).withColumn(
        "number", record_index
    )
    record_lines = F.sort_array(F.collect_list(F.struct("start", "line", "record")))[
        "record"
    ]
    return numbered.groupBy("file", "owner", "number").agg(
        F.array_join(record_lines, "\n").alias("record"),
        F.bool_or("is_header").alias("is_header"),
    )
