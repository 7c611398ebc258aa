"""Group words with their spelling variants: words that differ by one edit.

One edit changes the letter counts of a word by a squared distance of 2 at most, and its length by
1 at most. Words are therefore compared as rows of letter counts: the products of two blocks of
words of the same or adjacent lengths give all squared distances at once, and only close pairs
are compared letter by letter. One edit also leaves the first or the second half of a word as it
was, so a block only holds words that share a half. Large blocks are cut into tiles, and each pair
of tiles is a piece of work of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.slices import small_side

#: Words in a tile, and words that a task compares.
_TILE, _PER_TASK = 2_000, 100_000
#: Letters are counted in this many columns by code point; letters that share one only add candidates.
_COLUMNS = 128

_NEAR = pa.schema({"word": pa.string(), "near": pa.string(), "near_n": pa.int64()})


def _keyed(words: DataFrame, least: int) -> DataFrame:
    """Each word with its blocks: `shorter` is the shorter length of the pairs, `half` which half they share."""
    lengths = F.filter(F.array(F.length("word"), F.length("word") - 1), lambda m: m >= least)
    rows = words.withColumn("shorter", F.explode(lengths)).withColumn("half", F.explode(F.array(F.lit(0), F.lit(1))))
    cut = F.floor(F.col("shorter") / 2).cast("int")
    part = F.when(F.col("half") == 0, F.substring("word", F.lit(1), cut)).otherwise(F.right("word", F.col("shorter") - cut))
    return rows.withColumn("key", F.xxhash64("shorter", "half", part))


def _tiled(rows: DataFrame, tile: int) -> DataFrame:
    """Rows with `block`, the key and the pair of tiles to compare, and `side`, the tile of the word in it."""
    large = small_side(rows.groupBy("key").agg(F.count("*").alias("size")).where(F.col("size") > tile))
    rows = rows.join(large, "key", "left").withColumn("tiles", F.coalesce(F.ceil(F.col("size") / tile), F.lit(1)).cast("int"))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    block = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    return rows.select("word", "n", "shorter", "half", block.alias("block"), (F.col("own") > F.col("other")).alias("later"), (F.col("own") == F.col("other")).alias("within"))


def _near(letters: np.ndarray, long: np.ndarray, left: np.ndarray, right: np.ndarray, half: int) -> np.ndarray:
    """Pairs of rows of `letters` (code points, 0 beyond the end) that differ by one edit.

    Pairs lead from a word of the shorter length in `left` to any word in `right`. Those that share their first half are only
    found with `half` 0, so that no pair is found twice.
    """
    width = letters.shape[1]
    counts = np.bincount((np.arange(len(letters))[:, None] * _COLUMNS + letters % _COLUMNS).ravel(), minlength=len(letters) * _COLUMNS)
    counts = counts.reshape(len(letters), _COLUMNS).astype(np.float64)
    counts[:, 0] -= (letters == 0).sum(axis=1)
    left = left[~long[left]]
    a, b = counts[left], counts[right]
    squared = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * (a @ b.T)
    i, j = np.nonzero(squared <= 2)
    i, j = left[i], right[j]
    x, y = letters[i], letters[j]
    same = x == y
    start = np.where(same.all(axis=1), width, np.argmin(same, axis=1))  # letters before the first difference
    after = np.cumsum((x[:, 1:] != y[:, 1:])[:, ::-1], axis=1)[:, ::-1]  # differences from each letter on
    after = np.concatenate([after, np.zeros((len(x), 2), after.dtype)], axis=1)
    replaced = after[np.arange(len(x)), np.minimum(start, width)] == 0
    shifted = np.cumsum((x[:, :-1] != y[:, 1:])[:, ::-1], axis=1)[:, ::-1]
    shifted = np.concatenate([shifted, np.zeros((len(x), 2), shifted.dtype)], axis=1)
    inserted = shifted[np.arange(len(x)), np.minimum(start, width)] == 0
    near = np.where(long[j], inserted, replaced) & (start < width) & ((start < (width - 1) // 2) == bool(half))
    return np.stack([i[near], j[near]], 1)


def _compare(rows: pa.Table) -> pa.Table:
    """Near words of the blocks in a table, each pair in both directions."""
    rows = rows.sort_by("block")
    words, n = rows["word"].to_pylist(), rows["n"].to_numpy()
    block, shorter, half, later, within = (rows[c].to_numpy() for c in ("block", "shorter", "half", "later", "within"))
    starts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
    found = []
    for start, end in zip(starts, np.append(starts[1:], len(block))):
        if end - start < 2:
            continue
        m = int(shorter[start])
        letters = np.array(words[start:end], f"U{m + 1}").view(np.uint32).reshape(-1, m + 1)
        long = letters[:, -1] > 0
        every = np.arange(end - start)
        if within[start]:
            pairs = _near(letters, long, every, every, half[start])
            pairs = pairs[long[pairs[:, 1]] | (pairs[:, 0] < pairs[:, 1])]
        else:
            one, two = every[~later[start:end]], every[later[start:end]]
            pairs = _near(letters, long, one, two, half[start])
            back = _near(letters, long, two, one, half[start])
            pairs = np.concatenate([pairs, back[long[back[:, 1]]]])
        found.append(pairs + start)
    pairs = np.concatenate([np.zeros((0, 2), np.int64), *found])
    a, b = pa.array(np.concatenate([pairs[:, 0], pairs[:, 1]])), np.concatenate([pairs[:, 1], pairs[:, 0]])
    return pa.Table.from_arrays([rows["word"].take(a), rows["word"].take(pa.array(b)), pa.array(n[b])], schema=_NEAR)


def near_words(counted: DataFrame, least_length: int = 7, tile: int = _TILE) -> DataFrame:
    """Rows (word, near, near_n) of all distinct words (word, n) that differ by one inserted, deleted or replaced letter."""
    rows = _tiled(_keyed(counted, least_length), tile)
    tasks = 4 * counted.count() // _PER_TASK + 1
    # The number of tasks is fixed, as a partition is small before it is compared.
    dealt = rows.withColumn("task", F.pmod(F.xxhash64("block"), F.lit(max(tasks, counted.sparkSession.sparkContext.defaultParallelism))))
    return dealt.groupBy("task").applyInArrow(_compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """Rows (word, root): where the forms of forms end. Each step doubles the distance covered."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(on, "root", "left").checkpoint()
        roots = further.select("word", F.coalesce("next", "root").alias("root"))
        if further.where("next is not null").isEmpty():
            return roots


def spelling_variants(words: DataFrame, word: str | Column = "word", least_length: int = 7, least_count: int = 2, ratio: int = 10, tile: int = _TILE) -> DataFrame:
    """One row per distinct word of `words`, which has a row per occurrence, with the word it is a variant of.

    Only words of `least_length` letters (code points) and `least_count` occurrences (n) take part.
    Two words are near if they differ by exactly one inserted, deleted or replaced letter; n_near
    counts a word's near words. `form` is the most frequent of them (of equally frequent ones the
    smallest), if it is at least `ratio` times as frequent as the word, and form_n its
    frequency. `root` follows forms to the last one; it is the word itself if it has no form.
    Nulls are left out. `ratio` must be over 1, or forms could lead in a circle.
    """
    counted = words.groupBy((F.col(word) if isinstance(word, str) else word).alias("word")).agg(F.count("*").alias("n"))
    counted = counted.where((F.length("word") >= least_length) & (F.col("n") >= least_count)).checkpoint()
    near = near_words(counted, least_length, tile).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    known = counted.join(near, "word", "left").withColumn("is_form", F.coalesce(-F.col("top.less") >= ratio * F.col("n"), F.lit(False)))
    known = known.select(
        "word", F.when(F.col("is_form"), F.col("top.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("is_form"), -F.col("top.less")).alias("form_n"),
    ).checkpoint()
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
