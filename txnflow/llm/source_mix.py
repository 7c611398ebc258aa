"""Mix text sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. Whole passes over the source come first. The rest is
drawn by Efraimidis-Spirakis sampling: a document with quality weight w gets the key
-ln(u) / w, with u uniform, and documents are taken in the order of their keys until the
prefix sum of their sizes reaches the budget. Only the key at which a source stops is
needed to decide on a document, so texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.llm.slices import ordered_slices, small_side

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"


def word_count(text: Column) -> Column:
    """Number of runs of characters that are not ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def clean_text_weight(text: Column) -> Column:
    """Quality weight in (0, 1]: falls as markup-like symbols take up more of the text."""
    kept = F.length(F.translate(text, _SYMBOLS, ""))
    symbols = 1 - kept / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(1 / (1 + 20 * symbols), F.lit(1.0))


def source_targets(
    docs: DataFrame, shares: Sequence[float], total: float, max_epochs: int, source: str = "source", size: str = "size"
) -> DataFrame:
    """One row per source with source_size and target, both in words.

    `total` times all words are shared out by `shares`, dealt in turn to the sources in code
    point order, null last. No target exceeds `max_epochs` times its source; what is over goes
    to the other sources by their shares. Takes one narrow row per source into one task.
    """
    by_name = Window.orderBy(F.col(source).asc_nulls_last())
    share = F.element_at(F.array(*[F.lit(float(x)) for x in shares]), ((F.row_number().over(by_name) - 1) % len(shares) + 1).cast("int"))
    sources = (
        docs.groupBy(source).agg(F.sum(size).alias("source_size"))
        .withColumn("share", share)
        .withColumn("most", F.col("source_size") * float(max_epochs))
    )
    # Sources that reach their limit come first in this order. `level` is the words per unit
    # of share left for a source and all after it; it falls from the first that stays below its limit.
    order = Window.orderBy(F.col("most") / F.col("share"), F.col(source).asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(1))
    spent = F.coalesce(F.sum("most").over(before), F.lit(0.0))
    given = F.coalesce(F.sum("share").over(before), F.lit(0.0))
    budget = F.sum("source_size").over(everything) * float(total)
    sources = sources.withColumn("level", (budget - spent) / (F.sum("share").over(everything) - given))
    full = F.col("most") <= F.col("level") * F.col("share")
    level = F.max(F.when(~full, F.col("level"))).over(everything)
    return sources.select(source, "source_size", F.when(full, F.col("most")).otherwise(level * F.col("share")).alias("target"))


def mix_sources(
    docs: DataFrame,
    shares: Sequence[float] = (3, 1, 2),
    total: float = 1.5,
    max_epochs: int = 2,
    weight: Column | None = None,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """`docs` with size, source_size, target and taken (words that the mix takes, repeats counted).

    A document is taken whole: taken is a multiple of size, at most `max_epochs` times. Each
    source misses its target by half of its longest document at most, and equal rows (same
    source, id and size) are taken together. `weight` is the quality weight, over 0; by
    default it comes from the text. The same rows, `seed` and weights give the same mix.
    A null or empty text has size 0 and nothing is taken. A null source is a source of its
    own. Columns of `docs` named like one of the four new ones are replaced.
    """
    docs = docs.drop("source_size", "target", "taken").withColumn("size", word_count(F.col(text)))
    # 2**-53 times 53 random bits, moved off 0.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 11) + F.lit(0.5)) * F.lit(2.0**-53)
    key = F.struct((-F.log(uniform) / (clean_text_weight(F.col(text)) if weight is None else weight)).alias("key"),
                   F.col(doc_id).alias("id"), F.col("size").alias("words"))
    items = docs.select(F.col(source).alias("source"), "size", key.alias("rank")).groupBy("source", "rank").agg(F.sum("size").alias("size")).checkpoint()

    targets = small_side(source_targets(items, shares, total, max_epochs))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    plan = small_side(plan.join(_last_taken(items, plan), F.col("source").eqNullSafe(F.col("of")), "left").drop("of"))
    plan = plan.select(F.struct("source_size", "target", "epochs", "last").alias("_mix"), F.col("source").alias("_source"))

    taken = F.col("size") * (F.col("_mix.epochs") + F.coalesce(key <= F.col("_mix.last"), F.lit(False)).cast("long"))
    return docs.join(plan, docs[source].eqNullSafe(plan["_source"]), "left").select(
        *(docs[c] for c in docs.columns), F.col("_mix.source_size").alias("source_size"), F.col("_mix.target").alias("target"), taken.alias("taken")
    )


def _last_taken(items: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source (`of`), the greatest rank (`last`) that the part after the whole passes still takes."""
    sliced = ordered_slices(items, "source", "rank")
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sliced.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    sums = sums.select("source", "slice", "words", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    budgets = plan.select(F.col("source").alias("of"), "rest")
    sums = sums.join(budgets, F.col("source").eqNullSafe(F.col("of"))).where((F.col("before") <= F.col("rest")) & (F.col("rest") > 0))
    sums = small_side(sums.select("of", F.col("slice").alias("at"), "before", "rest"))
    so_far = Window.partitionBy("of", "at").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return (
        sliced.join(sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
        .withColumn("sum", F.col("before") + F.sum("size").over(so_far))
        .where(F.col("sum") - F.col("size") / 2 <= F.col("rest"))
        .groupBy("of").agg(F.max("rank").alias("last"))
    )
