"""Detect CSV record boundaries on the executors, so that a single file can be read in parallel.

Spark divides a large file into *splits* at line breaks. A line break ends a record unless it is inside quotes,
which a task cannot determine from its own split. Each split is therefore scanned once while tracking both possible
initial quote states: outside and within quotes. One summary row per split is then enough to resolve the actual state.
Lines are processed batch by batch as they are read, so no task has to sort or buffer a whole split.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from epiweave.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches any complete fields followed by an unterminated quoted field.
# As in Spark's CSV reader, only a leading quote opens a quoted field.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)

# The two possible quote states at the start of a line or split.
_INITIAL_QUOTE_STATES = {"outside": False, "within": True}

_QUOTE_STATE_SCHEMA = (
    "_file string, _split long, _serial long, line string, "
    + ", ".join(
        f"{state} boolean, continues_{state} boolean, begun_{state} long"
        for state in _INITIAL_QUOTE_STATES
    )
)


def file_position_columns() -> list[Column]:
    """Return a row's ``_file`` path, ``_split`` byte offset and ``_serial`` ID (consecutive within a split)."""
    return [
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_serial"),
    ]


def is_blank(line: Column) -> Column:
    return ~line.rlike(r"[^\x00-\x20]")


def _with_quote_transitions(text_df: DataFrame) -> DataFrame:
    """Flag whether each ``line`` ends inside quotes, for both initial states (``outside`` and ``within``)."""
    line = col("value")
    has_quote = line.contains('"')
    return text_df.select(
        *file_position_columns(),
        line.alias("line"),
        (has_quote & line.rlike(_UNCLOSED_QUOTE_PATTERN)).alias("outside"),
        (~has_quote | concat(lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN)).alias(
            "within"
        ),
    )


def describe_files(spark: SparkSession, path: str) -> DataFrame:
    """Summarize each non-blank ``file``: ``first_line``, ``spans_lines`` (has multiline records) and ``is_large``.

    A file is large if it is splittable and exceeds ``spark.sql.files.maxPartitionBytes``.
    """
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    lines_df = _with_quote_transitions(spark.read.text(path)).filter(
        ~is_blank(col("line"))
    )
    # Using collect_set also keeps this a hash aggregate; Spark would otherwise sort all lines to find the first.
    return lines_df.groupBy(col("_file").alias("file")).agg(
        F.min(struct("_split", "_serial", "line"))["line"].alias("first_line"),
        bool_or("outside").alias("spans_lines"),
        (array_max(collect_set("_split")) >= max_partition_bytes).alias("is_large"),
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted field, so the record continues on the next line."""
    return line.rlike(_UNCLOSED_QUOTE_PATTERN)


def read_multiline_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read LF or CRLF files into one row per ``record``, with its ``_file`` and 0-based index (``_serial``)."""
    lines_df = _with_quote_transitions(
        spark.read.text(list(paths), lineSep="\n")
    ).withColumn("blank", is_blank(col("line")))
    lines_df = materialize(
        lines_df.mapInArrow(_track_line_quote_states, _QUOTE_STATE_SCHEMA), "lines"
    )

    df = lines_df.join(
        materialize(_resolve_split_start_states(lines_df), "splits"),
        ["_file", "_split"],
    ).select(
        "_file",
        (col("begun_before") + _select_by_start_state("begun_") - 1).alias("_serial"),
        struct("_split", "_serial", "line").alias("part"),
        (_select_by_start_state("continues_") | _select_by_start_state()).alias(
            "is_partial"
        ),
    )
    record_text = array_join(sort_array(collect_list("part"))["line"], "\n").alias(
        "record"
    )
    multiline_df = df.filter("is_partial").groupBy("_file", "_serial").agg(record_text)
    single_line_df = df.filter(~col("is_partial") & ~is_blank(col("part.line"))).select(
        "_file", "_serial", "part.line"
    )
    return multiline_df.union(single_line_df).withColumn(
        "record", regexp_replace("record", r"\r\z", "")
    )


def _track_line_quote_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply the logic of :func:`_accumulate_quote_states` to each split's lines, which the scan yields in order.

    For each initial state, also add whether the line continues a record (``continues_*``) and a running count
    of the records started in the split (``begun_*``).
    """
    current_split = None
    for batch in _slice_batches_by_split(batches):
        if (
            split := (batch["_file"][0].as_py(), batch["_split"][0].as_py())
        ) != current_split:
            current_split = split
            is_open = dict(_INITIAL_QUOTE_STATES)
            counts = dict.fromkeys(_INITIAL_QUOTE_STATES, 0)
        outside, within, blank = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in (*_INITIAL_QUOTE_STATES, "blank")
        )
        toggles = np.cumsum(outside & ~within)
        last_reset = np.maximum.accumulate(
            np.where(outside == within, np.arange(len(batch)), -1)
        )
        output_cols = {
            name: batch[name] for name in ("_file", "_split", "_serial", "line")
        }
        for state in _INITIAL_QUOTE_STATES:
            ends_open = (
                np.where(
                    last_reset < 0, is_open[state], (outside + toggles)[last_reset]
                )
                + toggles
            ) % 2 == 1
            is_continuation = np.append(is_open[state], ends_open[:-1])
            running_count = counts[state] + np.cumsum(~is_continuation & ~blank)
            output_cols |= {
                state: ends_open,
                f"continues_{state}": is_continuation,
                f"begun_{state}": running_count,
            }
            is_open[state], counts[state] = ends_open[-1], running_count[-1]
        yield pa.record_batch(output_cols)


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        split_changed = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("_file", "_split")
            )
        )
        boundaries = [
            0,
            *(
                np.flatnonzero(split_changed.to_numpy(zero_copy_only=False)) + 1
            ).tolist(),
            len(batch),
        ]
        yield from (
            batch[start:stop] for start, stop in zip(boundaries, boundaries[1:])
        )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _accumulate_quote_states(chunks_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Make ``outside`` and ``within`` cumulative, covering all text from the first chunk through the current one.

    Each chunk either preserves the quote state, toggles it, or resets it to a value independent of the initial state.
    """
    outside = col("outside")
    within = col("within")
    toggles = col("swaps")
    last_reset = last(
        when(outside == within, outside.cast("int") + toggles), ignorenulls=True
    )
    return (
        chunks_df.withColumn(
            "swaps", count_if(outside & ~within).over(_cumulative_window(window))
        )
        .withColumn("fixed", last_reset.over(_cumulative_window(window)))
        .withColumns(
            {
                name: (coalesce("fixed", lit(int(is_open))) + toggles) % 2 == 1
                for name, is_open in _INITIAL_QUOTE_STATES.items()
            }
        )
        .drop("swaps", "fixed")
    )


def _select_by_start_state(prefix: str = "") -> Column:
    return when(col("begins_within"), col(f"{prefix}within")).otherwise(
        col(f"{prefix}outside")
    )


def _resolve_split_start_states(lines_df: DataFrame) -> DataFrame:
    """Compute each split's initial quote state (``begins_within``) and record offset in its file (``begun_before``)."""
    window = Window.partitionBy("_file").orderBy("_split")
    last_values = (
        max_by(name, "_serial").alias(name)
        for state in _INITIAL_QUOTE_STATES
        for name in (state, f"begun_{state}")
    )
    splits_df = _accumulate_quote_states(
        lines_df.groupBy("_file", "_split").agg(*last_values), window
    )
    splits_df = splits_df.withColumn(
        "begins_within", lag("outside", 1, False).over(window)
    )
    offset = F.sum(_select_by_start_state("begun_")).over(
        _cumulative_window(window)
    ) - _select_by_start_state("begun_")
    return splits_df.select(
        "_file", "_split", "begins_within", offset.alias("begun_before")
    )
