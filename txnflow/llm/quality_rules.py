"""Quality rules whose thresholds adapt to each language and source.

A fixed cutoff fits one kind of text. Here every measure of a document is compared with the
quartiles of its own language and source. They come from mergeable sketches: counts per bin,
with bins that widen by a constant factor, so that sketches of any parts of the data add up
to the sketch of the whole, in any order, and a quantile is off by half a bin at most.

Where much of a group is junk, its quartiles are those of the junk. The limits of its language
and of all documents, for which copies of a text count once, therefore bound those of a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.llm.slices import small_side
from txnflow.llm.textblocks import SPACE, TextBlock, covered, group_of, mix, struct, sums, text_function

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_REPEAT_WINDOW = 5
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Each measure, with the distance beyond the upper quartile that is always tolerated.
_TOLERANCE = {"symbol_rate": 0.2, "dup_line_rate": 0.3, "repeat_rate": 0.15, "word_length": 3.0}
_BIN_GROWTH = 1.02
_LEAST = 1e-4


def _repeated(keys: np.ndarray, first_too: bool) -> np.ndarray:
    """Marks keys found twice or more; without `first_too`, all but the first of each."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    marks = np.zeros(len(keys), bool)
    marks[order[1:][same]] = True
    if first_too:
        marks[order[:-1][same]] = True
    return marks


def _count(block: TextBlock) -> pa.Array:
    starts, _ = block.words
    bounds = block.word_bounds
    first, windows = block.word_windows(_REPEAT_WINDOW)
    text_of = group_of(bounds)
    again = first[_repeated(windows ^ mix(text_of[first]), first_too=True)]

    line_starts, line_ends = block.spans(block.data != ord("\n"))
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_bounds = np.searchsorted(line_starts, block.starts)
    lines = block.hashes(line_starts, line_ends) ^ mix(group_of(line_bounds))
    return struct(
        n_words=np.diff(bounds),
        word_chars=sums(~SPACE[block.data] & ((block.data & 0xC0) != 0x80), block.starts),
        n_symbols=sums(_SYMBOL[block.data], block.starts),
        n_dup_lines=sums(_repeated(lines, first_too=False), line_bounds),
        n_repeat_words=sums(covered(again, _REPEAT_WINDOW, len(starts)), bounds),
        n_lines=np.diff(line_bounds),
    )


#: Counts of a text: words (split at ASCII white space), code points in words, symbols, lines with
#: a word that repeat an earlier line, words in five-word runs that occur twice or more, lines with a word.
text_counts = text_function(_count, ", ".join(f"{c} long" for c in (*_COUNTS, "n_lines")))


def _bin(value: Column) -> Column:
    return F.when(value > _LEAST, F.ceil(F.log(value / _LEAST) / float(np.log(_BIN_GROWTH)))).otherwise(F.lit(0)).cast("int")


def _bin_value(number: Column) -> Column:
    return F.when(number > 0, _LEAST * F.pow(F.lit(_BIN_GROWTH), number - 0.5)).otherwise(F.lit(0.0))


def adaptive_limits(measured: DataFrame, groups: list[str], spread: float) -> DataFrame:
    """Per group and measure, the upper limit: upper quartile + `spread` times the distance between quartiles.

    A group's sketch has one row per bin in use, of which a measure has under 2,000.
    """
    long = measured.select(*groups, F.explode(F.create_map(*[x for m in _TOLERANCE for x in (F.lit(m), _bin(F.col(m)))])).alias("measure", "bin"))
    sketch = long.groupBy(*groups, "measure", "bin").agg(F.count("*").alias("n"))
    group = Window.partitionBy(*groups, "measure")
    rank = F.sum("n").over(group.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)) / F.sum("n").over(group)

    def quartile(q: float) -> Column:
        return F.min(F.when(F.col("rank") >= q, _bin_value(F.col("bin"))))

    limits = sketch.withColumn("rank", rank).groupBy(*groups, "measure").agg(quartile(0.25).alias("low"), quartile(0.75).alias("high"))
    tolerance = F.create_map(*[x for m, t in _TOLERANCE.items() for x in (F.lit(m), F.lit(t))])
    limit = F.col("high") + F.greatest(spread * (F.col("high") - F.col("low")), tolerance[F.col("measure")])
    return limits.groupBy(*groups).pivot("measure", list(_TOLERANCE)).agg(F.first(limit))


def _bounded_limits(measured: DataFrame, spread: float) -> DataFrame:
    """Limits of each language and source (_lang, _source, limit), none above those of the language or of all distinct texts."""
    texts = measured.select("lang", "text_hash", *_TOLERANCE).distinct()
    own = adaptive_limits(measured, ["lang", "source"], spread)
    own = own.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.struct(*_TOLERANCE).alias("own"))
    language = adaptive_limits(texts, ["lang"], spread).select("lang", F.struct(*_TOLERANCE).alias("language"))
    overall = adaptive_limits(texts.drop("lang").distinct(), [], spread).select(F.struct(*_TOLERANCE).alias("overall"))
    bounded = own.join(language, F.col("_lang").eqNullSafe(F.col("lang"))).crossJoin(overall)
    least = F.struct(*[F.least(f"own.{m}", f"language.{m}", f"overall.{m}").alias(m) for m in _TOLERANCE])
    return bounded.select("_lang", "_source", least.alias("limit"))


def apply_quality_rules(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", language: str = "lang", source: str = "source", spread: float = 4.0
) -> DataFrame:
    """One row per document: its id, counts (see `text_counts`), base_failed and kept.

    base_failed marks documents with under 10 words or with over a fifth of their words in
    repeated five-word runs. The others are kept unless a measure (symbols per word, share of
    repeated lines, share of repeated words, code points per word) is over the limit of their
    language and source, see `adaptive_limits`, or of a wider group. A null language or source is
    a group of its own; null and empty texts have no words and fail. Repeated rows each count in
    their own group, and once in wider ones.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    measured = (
        docs.select(F.col(doc_id).alias("doc_id"), F.col(language).alias("lang"), F.col(source).alias("source"),
                    F.xxhash64(text).alias("text_hash"), text_counts(F.col(text)).alias("counts"))
        .select("doc_id", "lang", "source", "text_hash", "counts.*")
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
        .withColumns({
            "symbol_rate": F.col("n_symbols") / words, "repeat_rate": F.col("n_repeat_words") / words,
            "dup_line_rate": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), "word_length": F.col("word_chars") / words,
        })
        .checkpoint()
    )
    limits = small_side(_bounded_limits(measured, spread))
    within = F.lit(True)
    for m in _TOLERANCE:
        within = within & (F.col(m) <= F.col(f"limit.{m}"))
    return (
        measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
        .select("doc_id", *_COUNTS, "base_failed", (~F.col("base_failed") & within).alias("kept"), *_TOLERANCE)
    )
