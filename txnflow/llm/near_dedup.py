"""Near-duplicate documents by DartMinHash signatures and banded joins.

A text is the weighted set of its five-word shingles; a shingle found c times covers c unit
cells. Darts hit every cell at random times, which depend on the cell alone. Each dart also
has a coordinate, and a signature keeps the earliest dart of each coordinate. Two texts agree
in a coordinate with a chance equal to their weighted Jaccard similarity. About k ln k darts
fill k coordinates, however long the text is, so the time limit shrinks as texts grow.

Texts that agree in a whole band of coordinates meet in a bucket. A task gets the cells of all texts
of a bucket and counts what one text has in common with all the others at once. It starts
with any text and goes on with those that are not in the largest class so far, until all of these
have been asked. No link between two classes can be missed then, and a large group of near
copies takes few steps. Buckets with the same texts are compared once. Very large buckets are cut
into tiles; what is left outside their largest class is then compared with every tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.components import connected_components
from txnflow.llm.textblocks import TextBlock, group_of, mix, struct, text_function

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 30, 8
COORDINATES = BANDS * BAND_ROWS
#: Darts that leave about one text in eight with an empty coordinate; such texts get more.
_DARTS = COORDINATES * (np.log(COORDINATES) + 2)
_STEP = 32
#: Cells that a task compares at once, and those of all buckets that go to one task.
_TILE_CELLS, _TASK_CELLS = 16 << 20, 4 << 20
_LINKS = pa.schema({"a": pa.int64(), "b": pa.int64()})


def _cells(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Unit cells of all shingles and their texts. Under five words, the whole text is its only shingle."""
    bounds = block.word_bounds
    text = group_of(bounds)
    first, shingles = block.word_windows(SHINGLE_WORDS)
    few = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < SHINGLE_WORDS))
    whole = np.zeros(len(few), np.uint64)
    for k in range(SHINGLE_WORDS - 1):
        at = bounds[few] + k
        more = at < bounds[few + 1]
        whole[more] = mix(whole[more] * np.uint64(31) + block.word_hashes[at[more]])
    keys, of = np.concatenate([shingles, whole]), np.concatenate([text[first], few])
    order = np.lexsort((keys, of))
    keys, of = keys[order], of[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (of[1:] != of[:-1]))[: len(keys)]
    copy = np.arange(len(keys)) - np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    return mix(keys + copy.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), of


def _waits(cells: np.ndarray, dart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A random number for each dart at a cell, and the time since the dart before it."""
    drawn = mix(cells + (dart.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03))
    return drawn, -np.log(((drawn >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)


def signatures(cells: np.ndarray, of: np.ndarray, n_texts: int) -> np.ndarray:
    """Earliest dart of each coordinate, a row per text; all 0 for a text without cells."""
    out = np.zeros((n_texts, COORDINATES), np.uint64)
    sizes = np.bincount(of, minlength=n_texts)
    until = _DARTS / np.maximum(sizes, 1)
    open_texts = sizes > 0
    while open_texts.any():
        mine = open_texts[of]
        cell, text, darts = cells[mine], of[mine], []
        drawn, time = _waits(cell, np.zeros(1))
        hit = time <= until[text]
        cell, text, time, drawn = cell[hit], text[hit], time[hit], drawn[hit]
        darts.append((text, time, drawn))
        done = 1
        while len(cell):
            drawn, wait = _waits(cell[:, None], np.arange(done, done + _STEP)[None, :])
            times = time[:, None] + np.cumsum(wait, axis=1)
            hit = times <= until[text][:, None]
            darts.append((np.broadcast_to(text[:, None], hit.shape)[hit], times[hit], drawn[hit]))
            more = hit[:, -1]
            cell, text, time, done = cell[more], text[more], times[more, -1], done + _STEP
        text, time, drawn = (np.concatenate(x) for x in zip(*darts))
        late_first = np.argsort(-time, kind="stable")
        text, drawn = text[late_first], drawn[late_first]
        scrambled = mix(drawn)
        out[text, (scrambled % np.uint64(COORDINATES)).astype(np.int64)] = scrambled | np.uint64(1)
        open_texts &= (out == 0).any(axis=1)
        until *= 2
    return out


def _sign(block: TextBlock) -> pa.Array:
    cells, of = _cells(block)
    found = signatures(cells, of, len(block))
    bands = np.zeros((len(block), BANDS), np.uint64)
    for k in range(BAND_ROWS):
        bands = mix(bands * np.uint64(31) + found[:, k::BAND_ROWS])
    whole = np.zeros(len(block), np.uint64)
    for k in range(BANDS):
        whole = mix(whole * np.uint64(31) + bands[:, k])
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32)), pa.array(bands.ravel().view(np.int64)))
    sizes = np.bincount(of, minlength=len(block))
    short = (cells >> np.uint64(32)).astype(np.uint32).tobytes()
    ends = pa.py_buffer(np.concatenate([[0], np.cumsum(sizes * 4)]).astype(np.int32))
    return struct(
        kind=pa.array(whole.view(np.int64), mask=sizes == 0), bands=lists, size=pa.array(sizes, pa.int64()),
        cells=pa.Array.from_buffers(pa.binary(), len(block), [None, ends, pa.py_buffer(short)]),
    )


#: Of each text: `kind`, equal for texts with equal shingles and null for texts without words; a key per band; the cells, 32 bits each.
sign = text_function(_sign, "kind long, bands array<long>, size long, cells binary")


def _links(cells: list[np.ndarray], asks: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links between these texts that join the same classes as all their links do.

    Only links of texts that `asks` marks are looked for.
    """
    sizes = np.array([len(c) for c in cells])
    text = np.repeat(np.arange(len(cells)), sizes)
    _, code = np.unique(np.concatenate(cells), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    group, open_, links = np.arange(len(cells)), asks.copy(), []
    while True:
        largest = np.bincount(group).argmax()
        left = np.flatnonzero(open_ & (group != largest))
        if not len(left):
            return links
        one = left[0]
        mark = np.zeros(code.max() + 1, bool)
        mark[code[starts[one] : starts[one] + sizes[one]]] = True
        both = np.bincount(text[mark[code]], minlength=len(cells))
        near = np.flatnonzero((both >= similarity * (sizes + sizes[one] - both)) & (group != group[one]))
        joined, at = np.unique(group[near], return_index=True)
        links += [(one, other) for other in near[at]]
        group[np.isin(group, joined)] = group[one]
        open_[one] = False


def _linked(rows: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between the kinds that share a `bucket`; `asks` marks those whose links matter."""
    cells = rows.agg(F.sum("size")).first()[0] or 0
    tasks = max(cells // _TASK_CELLS, rows.sparkSession.sparkContext.defaultParallelism)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("bucket")
        buckets, kinds, asks = (table[c].to_numpy() for c in ("bucket", "kind", "asks"))
        texts, found = table["cells"], []
        starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(buckets)]):
            if end - start > 1:
                cells = [np.frombuffer(c, np.uint32) for c in texts.slice(start, end - start).to_pylist()]
                found += [(start + i, start + j) for i, j in _links(cells, asks[start:end], similarity)]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.Table.from_arrays([pa.array(kinds[pairs[:, 0]]), pa.array(kinds[pairs[:, 1]])], schema=_LINKS)

    dealt = rows.select("bucket", "kind", "asks", "cells", F.pmod(F.xxhash64("bucket"), F.lit(tasks)).alias("task"))
    return dealt.groupBy("task").applyInArrow(compare, "a long, b long")


def _classes(signed: DataFrame, similarity: float, tile_cells: int = _TILE_CELLS) -> DataFrame:
    """Rows (node, root) of the kinds that belong to the class of another one."""
    kinds = signed.where("kind is not null").groupBy("kind").agg(F.first("bands").alias("bands"), F.first("size").alias("size"))
    members = kinds.select("kind", "size", F.posexplode("bands").alias("band", "key")).select("kind", "size", F.xxhash64("band", "key").alias("bucket"))
    same = F.bit_xor(F.xxhash64("kind")).alias("texts")
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("size").alias("cells"), same).where("n > 1")
    buckets = buckets.groupBy("texts", "n").agg(F.min("bucket").alias("bucket"), F.first("cells").alias("cells"))
    tiles = F.ceil(F.col("cells") / tile_cells).cast("int")
    members = members.join(buckets.select("bucket", tiles.alias("tiles")), "bucket").checkpoint()
    # The cells of each kind that meets another one; copies have the same.
    texts = signed.join(members.select("kind").distinct(), "kind", "left_semi").groupBy("kind").agg(F.first("cells").alias("cells")).checkpoint()

    own = F.pmod(F.xxhash64("kind", "bucket"), F.col("tiles")).cast("int")
    tiled = members.select(F.xxhash64("bucket", own).alias("bucket"), "kind", "size", F.lit(True).alias("asks"))
    links = _linked(tiled.join(texts, "kind"), similarity).checkpoint()
    roots = connected_components(links)
    large = members.where("tiles > 1").checkpoint()
    if large.isEmpty():
        return roots

    # Texts outside the largest class of a large bucket have not met all its tiles yet.
    large = large.join(roots, F.col("kind") == F.col("node"), "left").select("bucket", "kind", "size", "tiles", F.coalesce("root", "kind").alias("root"))
    classes = large.groupBy("bucket", "root").agg(F.count("*").alias("n"), F.sum("size").alias("cells"))
    most = classes.groupBy("bucket").agg(F.max(F.struct("n", "root")).getField("root").alias("most"), F.sum("cells").alias("all"), F.max(F.struct("n", "cells")).getField("cells").alias("in_most"))
    large = large.join(most.where("all > in_most"), "bucket").withColumn("outside", F.col("root") != F.col("most"))
    rounds = F.ceil((F.col("all") - F.col("in_most")) / tile_cells).cast("int")
    row = large.withColumns({"own": own, "rounds": rounds, "turn": F.pmod(F.xxhash64("kind"), rounds).cast("int")})
    every = row.select("bucket", "own", F.explode(F.sequence(F.lit(0), F.col("rounds") - 1)).alias("turn"), "kind", "size", F.lit(False).alias("asks"))
    asking = row.where("outside").select("bucket", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("own"), "turn", "kind", "size", F.lit(True).alias("asks"))
    met = every.union(asking).groupBy(F.xxhash64("bucket", "own", "turn").alias("bucket"), "kind", "size").agg(F.bool_or("asks").alias("asks"))
    return connected_components(links.union(_linked(met.join(texts, "kind"), similarity)).checkpoint())


def _grouped(docs: DataFrame, similarity: float, doc_id: str, text: str) -> DataFrame:
    """Rows (doc_id, text_hash, group), one per document; texts without a word have no group."""
    signed = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), sign(F.col(text)).alias("s"))
    signed = signed.select("doc_id", "text_hash", "s.*").checkpoint()
    roots = _classes(signed, similarity)
    grouped = signed.select("doc_id", "text_hash", "kind").join(roots, F.col("kind") == F.col("node"), "left")
    return grouped.select("doc_id", "text_hash", F.coalesce("root", "kind").alias("group")).checkpoint()


def near_duplicates(docs: DataFrame, similarity: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (doc_id, text_hash, class_id) per document; near-duplicates share a class.

    Two texts are near-duplicates if the weighted Jaccard similarity of their five-word
    shingles is `similarity` or more; classes are connected through such pairs, and class_id is
    the least doc_id of the class. Words are split at ASCII white space and compared as they
    are. A text under five words only matches equal ones. Null texts and texts without a word
    are classes of their own, with their own doc_id. Repeated rows are all returned.
    A pair at exactly 0.8 has a chance of over 0.99 to meet in a band, where its shingles decide;
    pairs below the limit are never linked but through others.
    """
    grouped = _grouped(docs, similarity, doc_id, text)
    least = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least")).checkpoint()
    return grouped.join(least, "group", "left").select("doc_id", "text_hash", F.coalesce("least", "doc_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `docs` without those that repeat an earlier text, see `near_duplicates`.

    One row of each class stays: that of the least doc_id, or one without an id if no other has
    any. Of the documents without a word only repeated rows go.
    """
    rows = _grouped(docs, similarity, doc_id, text).groupBy("group", "doc_id", "text_hash").agg(F.count("*").alias("n"))
    best = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "n")).alias("best")
    stay = rows.where("group is not null").groupBy("group").agg(best).select("best.doc_id", "best.text_hash", "best.n", F.lit(False).alias("_alone"))
    stay = stay.union(rows.where("group is null").select("doc_id", "text_hash", "n", F.lit(True)))
    stay = stay.select(F.col("doc_id").alias("_stays"), F.col("text_hash").alias("_text"), F.col("n").alias("_rows"), "_alone").checkpoint()
    same = docs[doc_id].eqNullSafe(F.col("_stays")) & (F.xxhash64(docs[text]) == F.col("_text"))
    once = docs.join(stay.where("_rows = 1"), same, "left_semi")
    repeated = docs.join(stay.where("_rows > 1"), same).drop("_stays", "_text", "_rows").distinct().checkpoint()
    repeated = repeated.where("_alone").union(repeated.where("not _alone").dropDuplicates([doc_id, text]))
    return once.union(repeated.drop("_alone"))
