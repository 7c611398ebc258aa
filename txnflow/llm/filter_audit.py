"""How document filters overlap: what each one removes, in every order of applying them.

Four filters judge a text on its own; the fifth removes copies of a text that a smaller document
id has. Files are read as a stream. Its state holds, for each text, the least id so far and which
filters that document fails. When a smaller id arrives later, the document that held the text
becomes a copy: its old failures are taken back from the counters and the new ones added. So the
counters are right after every micro-batch, and later files only cost their own rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from txnflow.llm.textblocks import TextBlock, group_of, sums, text_function
from txnflow.streaming.sinks import ChangelogSink, start, wait

#: Few words, repetitive words, many capitals, symbols, copy of a smaller id. Bit k of `fails` is filter k.
FILTERS = "ABCDE"
_COPY = 16
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#$%&*|")] = True

#: A document as the state sees it: `text` is a digest, null for rows that are copies for certain; `n` counts equal rows.
_ROWS = "bucket long, text binary, doc_id long, part string, good boolean, toxic boolean, fails int, n long"
_COUNTED = ["part", "good", "toxic", "fails"]
_CHANGES = "part string, good boolean, toxic boolean, fails int, n long"
#: Documents whose state is kept in one entry.
_PER_BUCKET = 500


def _failures(block: TextBlock) -> pa.Array:
    text = group_of(block.word_bounds)
    order = np.lexsort((block.word_hashes, text))
    hashes, of = block.word_hashes[order], text[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1]))[: len(of)]
    n_words, distinct = np.diff(block.word_bounds), np.bincount(of[new], minlength=len(block))
    capitals = sums((block.data >= ord("A")) & (block.data <= ord("Z")), block.starts)
    characters = sums((block.data & 0xC0) != 0x80, block.starts)
    fails = [n_words < 100, 100 * distinct < 80 * n_words, 100 * capitals > 10 * characters, sums(_SYMBOL[block.data], block.starts) > 0]
    return pa.array(sum(f.astype(np.int32) << k for k, f in enumerate(fails)), pa.int32())


#: The filters A to D that a text fails, as bits.
failures = text_function(_failures, "int")


def _judge(rows: pd.DataFrame, held: int = 0) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The rows with the least id of their text, and the changes of counters; the first `held` rows have been counted as such."""
    first = (rows["doc_id"] == rows.groupby("text")["doc_id"].transform("min")).to_numpy()
    old = np.arange(len(rows)) < held
    copies = rows[~first].assign(fails=lambda x: x["fails"] | _COPY)
    back = rows[old & ~first].assign(n=lambda x: -x["n"])
    changes = pd.concat([rows[first & ~old], copies, back])
    return rows[first], changes


def _total(rows: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    return rows.groupby(by, as_index=False, sort=False)["n"].sum()


def _reduce(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep one row per text and batch, and count the others, so that a frequent text stays small."""
    for rows in batches:
        first, changes = _judge(rows)
        copies = _total(changes[changes["fails"] >= _COPY], ["bucket", *_COUNTED])
        yield pd.concat([first, copies.assign(text=None, doc_id=0)])[list(rows.columns)]


def _update(key: tuple, tables: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Bring the texts of a bucket up to date; yields changes of counters."""
    rows = pd.concat(list(tables)).drop(columns="bucket")
    certain = rows["text"].isna()
    known = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else rows[:0]
    first, changes = _judge(pd.concat([known, rows[~certain]], ignore_index=True), len(known))
    first = _total(first, ["text", "doc_id", *_COUNTED])[list(rows.columns)]
    out = pa.BufferOutputStream()
    table = pa.Table.from_pandas(first, preserve_index=False)
    with pa.ipc.new_stream(out, table.schema) as writer:
        writer.write_table(table)
    state.update((out.getvalue().to_pybytes(),))
    yield _total(pd.concat([changes, rows[certain]]), _COUNTED)


def update_audit(spark: SparkSession, documents: str, labels: DataFrame, folder: str, batches: int = 4) -> DataFrame:
    """Process the files of `documents` (a Parquet path) that `folder` hasn't seen yet; returns the counters.

    The first run deals the files over about so many micro-batches. `documents` has doc_id, text and
    lang; `labels` has doc_id, quality and toxic. Returns rows (part, good, toxic, fails, n): how many
    documents of a language fail just these filters. A null text is empty, a null language an empty
    string, and a null id the greatest. Rows that share the least id of a text are not copies.
    A document with several labels counts as good or toxic if one of them says so.
    """
    files = spark.read.parquet(documents)
    buckets = files.count() // _PER_BUCKET + 1
    # A pattern that only fits this path: unlike the plain path, it may name a single file.
    only = f"{documents[:-1]}[{documents[-1]}]"
    stream = spark.readStream.schema(files.schema).option("maxFilesPerTrigger", -(-len(files.inputFiles()) // batches) or 1).parquet(only)
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    judged = stream.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("text"), failures(text).alias("fails")
    )
    rows = judged.join(marks, "doc_id", "left").select(
        F.pmod(F.xxhash64("text"), F.lit(buckets)).alias("bucket"), "text", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "part",
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"), "fails", F.lit(1).cast("long").alias("n"),
    )
    changes = rows.mapInPandas(_reduce, _ROWS).groupBy("bucket").applyInPandasWithState(
        _update, _CHANGES, "texts binary", "update", GroupStateTimeout.NoTimeout
    )
    counters = ChangelogSink(f"{folder}/changes")
    wait(start(changes, f"{folder}/checkpoint", "update", None, sink=lambda rows, number: counters(rows.groupBy(*_COUNTED).agg(F.sum("n").alias("n")).coalesce(1), number)))
    return spark.read.schema(_CHANGES).parquet(f"{folder}/changes").groupBy(*_COUNTED).agg(F.sum("n").alias("n"))


def filter_overlap(counters: DataFrame) -> DataFrame:
    """For each part, order of the filters and step, what the filter of that step does.

    `kept` documents pass up to this step and `removed` ones go here. `redundant` ones fail this
    filter but went earlier; `unique_fails` fail no other filter. `good_lost` and `toxic_lost` are
    labelled ones among those removed. `shapley` sums what the filter removes over all orders.
    """
    orders = F.array(*[F.lit("".join(o)) for o in permutations(FILTERS)])
    steps = counters.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    bits = "transform(sequence(1, step), k -> shiftleft(1, ascii(substring(filter_order, k, 1)) - ascii('A')))"
    steps = steps.withColumn("bits", F.expr(bits)).withColumn("bit", F.element_at("bits", -1))
    steps = steps.withColumn("before", F.expr("aggregate(bits, 0, (x, y) -> x | y)").bitwiseXOR(F.col("bit")))
    hit = F.col("fails").bitwiseAND(F.col("bit")) > 0
    gone = F.col("fails").bitwiseAND(F.col("before")) > 0
    # A document that fails k filters is removed by each of them in one kth of all orders.
    share = F.lit(len(list(permutations(FILTERS)))) / F.greatest(F.bit_count("fails"), F.lit(1))
    columns = {
        "kept": ~hit & ~gone, "removed": hit & ~gone, "redundant": hit & gone, "unique_fails": F.col("fails") == F.col("bit"),
        "good_lost": hit & ~gone & F.col("good"), "toxic_lost": hit & ~gone & F.col("toxic"),
    }
    return steps.groupBy("part", "filter_order", "step").agg(
        *[F.sum(F.when(c, F.col("n")).otherwise(0)).alias(name) for name, c in columns.items()],
        F.sum(F.when(hit, F.col("n") * share).otherwise(0)).cast("long").alias("shapley"),
    )


#: The same figures in DuckDB's SQL, over the tables `documents` and `labels`.
FILTER_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce("text", '') AS t,
           regexp_extract_all(coalesce("text", ''), '[^\x20\x09-\x0D]+') AS w
    FROM documents
),
marks AS (SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic FROM labels GROUP BY doc_id),
judged AS (
    SELECT part, coalesce(good, false) AS good, coalesce(toxic, false) AS toxic,
           (CASE WHEN len(w) < 100 THEN 'A' ELSE '' END)
        || (CASE WHEN 100 * len(list_distinct(w)) < 80 * len(w) THEN 'B' ELSE '' END)
        || (CASE WHEN 100 * length(regexp_replace(t, '[^A-Z]', '', 'g')) > 10 * length(t) THEN 'C' ELSE '' END)
        || (CASE WHEN regexp_matches(t, '[#$%&*|]') THEN 'D' ELSE '' END)
        || (CASE WHEN texts.doc_id > min(texts.doc_id) OVER (PARTITION BY t) THEN 'E' ELSE '' END) AS fails
    FROM texts LEFT JOIN marks USING (doc_id)
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
),
steps AS (SELECT filter_order, step, filter_order[step] AS f, filter_order[1:step - 1] AS earlier FROM orders, range(1, 6) r(step)),
seen AS (
    SELECT part, filter_order, step, f, good, toxic, fails, contains(fails, f) AS hit,
           step > 1 AND length(translate(fails, earlier, '')) < length(fails) AS gone
    FROM judged, steps
)
SELECT part, filter_order, step::INT AS step,
       count(*) FILTER (NOT hit AND NOT gone) AS kept, count(*) FILTER (hit AND NOT gone) AS removed,
       count(*) FILTER (hit AND gone) AS redundant, count(*) FILTER (fails = f) AS unique_fails,
       count(*) FILTER (hit AND NOT gone AND good) AS good_lost, count(*) FILTER (hit AND NOT gone AND toxic) AS toxic_lost,
       coalesce(sum(120 // greatest(length(fails), 1)) FILTER (hit), 0)::BIGINT AS shapley
FROM seen GROUP BY part, filter_order, step
"""
