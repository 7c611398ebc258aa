"""Remove long passages that occurred earlier in the corpus.

Two texts that share 20 words may do so at any offset. Fingerprints of eight words, taken only
at positions that are 0, 1, 3 or 9 modulo 13, still find them: these residues are a difference
cover, so for any two offsets one of the 13 first shifts puts both texts on such a position.
Around anchors that are shared, the match is extended to whole windows of 20 words.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.first_seen import NO_ID, bucket_count, keyed, marked, shared_places
from txnflow.llm.textblocks import TextBlock, covered, cut, group_of, struct

WINDOW = 20
_PERIOD, _COVER = 13, (0, 1, 3, 9)
_ANCHOR = WINDOW - _PERIOD + 1


def _anchors(block: TextBlock, _: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    first, prints = block.word_windows(_ANCHOR)
    text = group_of(block.word_bounds)[first]
    place = first - block.word_bounds[text]
    at = np.isin(place % _PERIOD, _COVER)
    return prints[at], text[at], place[at]


def _windows(block: TextBlock, anchors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    bounds = block.word_bounds
    near = np.zeros(bounds[-1] + _PERIOD, bool)
    shared = marked(anchors, bounds)
    for shift in range(_PERIOD):
        near[np.maximum(shared - shift, 0)] = True
    first, prints = block.word_windows(WINDOW)
    text = group_of(bounds)[first]
    at = near[first]
    return prints[at], text[at], (first - bounds[text])[at]


def _remove(texts: pa.Array, windows: pa.Array) -> pa.Array:
    """Each text without the words of these windows and the white space after them."""
    parts, row = [], 0
    for part in cut(texts):
        parts.append(_remove_part(TextBlock(part), windows.slice(row, len(part))))
        row += len(part)
    return pa.concat_arrays(parts)


def _remove_part(block: TextBlock, windows: pa.Array) -> pa.Array:
    starts, _ = block.words
    bounds = block.word_bounds
    gone = covered(marked(windows, bounds), WINDOW, len(starts))
    # A word with the white space up to the next word; what precedes the first word stays.
    word = np.cumsum(np.bincount(starts, minlength=len(block.data))[: len(block.data)]) - 1
    text = group_of(block.starts)
    own = (word >= bounds[text]) if len(word) else np.zeros(0, bool)
    stay = ~(own & gone[word]) if len(gone) else np.ones(len(block.data), bool)
    ends = np.concatenate([[0], np.cumsum(stay)])[block.starts].astype(np.int32)
    kept = pa.Array.from_buffers(pa.string(), len(block), [None, pa.py_buffer(ends), pa.py_buffer(block.data[stay])])
    removed = np.concatenate([[0], np.cumsum(gone)])
    return struct(n_words=np.diff(bounds), n_removed=removed[bounds[1:]] - removed[bounds[:-1]], kept=kept)


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per document: doc_id, text_hash (of the input text), n_words, n_removed, the text that is left, and the columns `keep`.

    Words are split at ASCII white space. A word goes if it lies in a run of `WINDOW` words that
    also starts in a document with a smaller doc_id, or further up in the same text. Runs are
    judged on the input. Null ids count as the greatest; documents that share an id don't remove
    anything from each other. A null text counts as empty. White space after kept words stays.
    """
    docs = keyed(docs, doc_id, text, keep)
    buckets = bucket_count(docs)
    anchors = shared_places(docs, _anchors, buckets)
    near = docs.join(anchors.hint("shuffle_hash"), ["id", "text_hash"])
    windows = shared_places(near, _windows, buckets, F.col("places"), earlier=True, within=True)
    found = docs.join(windows.hint("shuffle_hash"), ["id", "text_hash"], "left")
    # Not declared deterministic, or a filter on the counts would run it a second time, in one more Python worker per task.
    left = F.arrow_udf(_remove, "n_words long, n_removed long, kept string").asNondeterministic()(F.col("text"), F.col("places"))
    return found.select("id", "text_hash", left.alias("left"), *keep).select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "text_hash", F.col("left.n_words").alias("n_words"),
        F.col("left.n_removed").alias("n_removed"), F.col("left.kept").alias("text"), *keep,
    )
