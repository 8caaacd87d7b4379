"""Detect and collapse consecutively repeated passages, such as those from looping generators and broken crawls."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from viewmart.llm.square_catchers import RunDetector
from viewmart.llm.words import split_words
from viewmart.llm.workers import build_list_array, with_text_results

_WORDS_PER_APPEND = 1 << 15
_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})


def find_runs(
    documents: DataFrame,
    min_repeats: int = 4,
    min_words: int = 6,
    *,
    keep_text: bool = True,
) -> DataFrame:
    """Add or replace the ``runs`` and ``collapsed`` text columns.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal span of at least
    ``min_words`` words that repeats its smallest period at least ``min_repeats`` times. Runs have a start, length
    and period, are sorted by start and then period, and may overlap or nest. ``collapsed`` drops the words after
    each run's first period and joins the rest with single spaces.

    Rows are processed in full and independently, without a shuffle, so duplicate rows are kept and empty input gives
    empty output. A null or blank text has no runs and collapses to the empty string. Other columns are preserved.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least twice")
    scan_batch = partial(_scan, min_repeats=min_repeats, min_words=min_words)
    result_schema = pa.schema({"runs": pa.list_(_RUN_TYPE), "collapsed": pa.string()})
    return with_text_results(documents, scan_batch, result_schema, keep_text)


def summarize_runs(
    documents: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Return each row's doc_id, run count, most repeated run, and SHA-256 digests of its runs and collapsed text.

    The most repeated run has the highest length / period, compared exactly, with ties going to the first. Its start,
    length, period and ``exponent_milli`` (that ratio times 1000, rounded down) are null if the row has no runs.
    """
    with_runs = find_runs(
        documents.select("doc_id", "text"), min_repeats, min_words, keep_text=False
    )
    best_run = "if(run.length * best.period > best.length * run.period, run, best)"
    run_lines = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return with_runs.selectExpr(
        "*", f"aggregate(runs, get(runs, 0), (best, run) -> {best_run}) AS top"
    ).selectExpr(
        "doc_id",
        "CAST(size(runs) AS BIGINT) AS n_runs",
        "top.*",
        "1000 * top.length div top.period AS exponent_milli",
        f"sha2(array_join({run_lines}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def _scan(texts: pa.Array, min_repeats: int, min_words: int) -> list[pa.Array]:
    words, bounds = split_words(texts)
    doc_indices, starts, periods, ends = _find_runs_in_batch(
        words.indices.to_numpy(), bounds, min_repeats, min_words
    )
    runs = pa.StructArray.from_arrays(
        [starts - bounds[doc_indices], ends - starts, periods], fields=list(_RUN_TYPE)
    )

    start_counts, end_counts = (
        np.bincount(offsets, minlength=len(words) + 1)
        for offsets in (starts + periods, ends)
    )
    keep_indices = np.flatnonzero(np.cumsum(start_counts - end_counts)[:-1] == 0)
    kept_words = build_list_array(
        words.take(keep_indices).dictionary_decode(),
        np.diff(np.searchsorted(keep_indices, bounds)),
    )
    return [
        build_list_array(runs, np.bincount(doc_indices, minlength=len(texts))),
        pc.binary_join(kept_words, " "),
    ]


def _find_runs_in_batch(
    words: np.ndarray, bounds: np.ndarray, min_repeats: int, min_words: int
) -> list[np.ndarray]:
    """Return each run's document index, start, period and end, with word offsets relative to the batch.

    The texts are concatenated into one stream, each followed by a unique sentinel so that no run spans two texts.
    """
    row_indices = np.arange(len(bounds) - 1)
    stream = np.insert(words, bounds[1:], -1 - row_indices)
    detector = RunDetector(
        len(stream),
        min_repeats,
        min_words,
        max_period=np.diff(bounds).max() // min_repeats,
    )
    chunks = np.split(stream, range(_WORDS_PER_APPEND, len(stream), _WORDS_PER_APPEND))
    runs = sorted(run for chunk in chunks for run in detector.append(chunk))
    starts, periods, ends = np.array(runs, np.int64).reshape(-1, 3).T.copy()
    doc_indices = np.searchsorted(bounds[1:] + row_indices, starts)
    return [doc_indices, starts - doc_indices, periods, ends - doc_indices]
