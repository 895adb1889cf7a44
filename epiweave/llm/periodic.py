"""Find tandem repeats (consecutively repeated word sequences) in a text and keep only the first occurrence.

A *square* is a word sequence followed by itself. It is *branching* if the next word does not continue the
repetition. The suffixes starting at its two halves then lie in different children of one LCP interval of the text's
suffix array, whose depth is the period. For each suffix i in the smaller child, it is therefore enough to check
whether the ranks of i - depth and i + depth lie in the other (Stoye and Gusfield, 2002). Every *run* ends in one
branching square of its period, and left-rotating that square word by word recovers the whole run.

This takes O(n log n) lookups for n words, regardless of the periods, and requires no shuffle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from epiweave.llm.arrays import (
    span_mask,
    build_list_array,
    batch_slices,
    concat_ranges,
    run_offsets,
)
from epiweave.llm.suffixes import SuffixArray
from epiweave.llm.texts import (
    WORD_REMOVAL_SCHEMA,
    remove_words,
    map_text_batches,
    split_words,
)

_RUNS = "runs array<struct<start: long, length: long, period: long>>"
_LOOKUP_BATCH_SIZE = 1 << 19


def collapse_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Add the ``runs`` found in each full text, and remove the words after the first period of each run.

    A run is a maximal span of words with smallest ``period`` q, whose ``length`` is at least both
    ``min_repeats`` * q and ``min_words``. Its ``start`` is a zero-based word offset. Runs may overlap and
    nest, and are sorted by start, then period. Each output row also contains the shortened
    ``text``, the original ``n_words``, ``n_removed`` and the ``removed_spans``.

    Rows are processed independently, including duplicates, and other columns are preserved regardless of name. A
    null text stays null; like an empty text, it has no words and no runs. Empty input produces empty output.
    """
    if min_repeats < 2:
        raise ValueError("A run has at least two repeats")
    result = map_text_batches(
        partial(_collapse, min_repeats, min_words), f"{_RUNS}, {WORD_REMOVAL_SCHEMA}"
    )
    new_columns = {
        name: result[name] for name in ("runs", "n_words", "n_removed", "removed_spans")
    }
    return docs.withColumns(
        {"text": when(col("text").isNotNull(), result["text"]), **new_columns}
    )


def _collapse(
    min_repeats: int, min_words: int, texts: pa.StringArray
) -> pa.StructArray:
    words = split_words(texts)
    suffixes = SuffixArray(words.codes, words.counts())
    runs = _squares_to_runs(suffixes, *_branching_squares(suffixes))
    runs = runs[:, runs[1] >= np.maximum(min_repeats * runs[2], min_words)]
    positions, lengths, periods = runs[:, np.lexsort([runs[2], runs[0]])]
    text_idx = np.searchsorted(suffixes.starts, positions, "right") - 1
    starts = positions - suffixes.starts[text_idx]
    flat_starts = words.offsets[text_idx] + starts
    removed = np.flatnonzero(
        span_mask(len(words.codes), flat_starts + periods, flat_starts + lengths)
    )
    run_structs = pa.StructArray.from_arrays(
        [starts, lengths, periods], ["start", "length", "period"]
    )
    columns = {
        "runs": build_list_array(run_structs, text_idx, len(texts)),
        **remove_words(texts, words, removed),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def _branching_squares(suffixes: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the exclusive end and the period of every branching square, sorted by end, then period."""
    lows, splits, highs = suffixes.branchings()
    is_left_smaller = splits - lows <= highs - splits
    starts = np.where(is_left_smaller, lows, splits)
    sizes = np.minimum(splits - lows, highs - splits)
    sibling_lows = np.where(is_left_smaller, splits, lows)
    sibling_highs = np.where(is_left_smaller, highs, splits)
    squares = [np.empty(0, np.int64)]
    for batch in batch_slices(sizes, _LOOKUP_BATCH_SIZE):
        positions = suffixes.order[concat_ranges(starts[batch], sizes[batch])]
        intervals = (
            suffixes.lcp[splits[batch]],
            sibling_lows[batch],
            sibling_highs[batch],
        )
        depths, low, high = (np.repeat(values, sizes[batch]) for values in intervals)
        for candidates in (positions - depths, positions + depths):
            ranks = suffixes.ranks.take(candidates, mode="clip")
            hits = np.flatnonzero((low <= ranks) & (ranks < high))
            squares.append(
                np.maximum(positions[hits], candidates[hits]) + depths[hits] << 32
                | depths[hits]
            )
    squares = np.sort(np.concatenate(squares))
    return squares >> 32, squares & 0xFFFFFFFF


def _squares_to_runs(
    suffixes: SuffixArray, ends: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return a three-row array with the start, length and period of each run.

    The shortest square ending at a position defines a run. Longer squares contained in that run only repeat its
    period, so they are merged into it. Each pass handles the shortest remaining squares; few passes are needed.
    """
    runs = [np.empty((3, 0), np.int64)]
    while len(ends):
        group_offsets = run_offsets(ends)
        end = ends[group_offsets[:-1]]
        period = periods[group_offsets[:-1]]
        length = 2 * period + suffixes.agreement(
            end - 2 * period - 1, end - period - 1, -1
        )
        runs.append(np.stack([end - length, length, period]))
        exceeds_run = 2 * periods > np.repeat(length, np.diff(group_offsets))
        ends = ends[exceeds_run]
        periods = periods[exceeds_run]
    return np.hstack(runs)
