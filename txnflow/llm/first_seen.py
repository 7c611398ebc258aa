"""Find passages that documents share, without moving their texts.

Every document contributes places with fingerprints. Tasks sum up their own part first and
ask about each fingerprint once; the questions are dealt out by fingerprint, packed into
arrays. The answers go back to the parts they came from and are handed out by document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.textblocks import TextBlock, cut, mix

_ASKED, _FOUND, _DOCUMENTS = 0, 1, 2
_MESSAGE = pa.schema({"bucket": pa.int32(), "part": pa.int64(), "kind": pa.int32(), "prints": pa.list_(pa.int64()), "ids": pa.list_(pa.int64()), "places": pa.list_(pa.int32())})
_MESSAGE_DDL = "bucket int, part long, kind int, prints array<long>, ids array<long>, places array<int>"
_ANSWER = pa.schema({"id": pa.int64(), "text_hash": pa.int64(), "places": pa.list_(pa.int32())})
_DOCUMENTS_PER_BUCKET = 2_000
_LEAST_BUCKETS = 256
#: Text that a task sums up at once.
_PART_BYTES = 8 << 20
#: Stands for a null doc_id: such documents come last.
NO_ID = 2**63 - 1

#: Of a block and the marks of its texts: fingerprints, the text that each is from, and its place in the text.
Extract = Callable[[TextBlock, pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def keyed(docs: DataFrame, doc_id: str, text: str, keep: Sequence[str] = ()) -> DataFrame:
    """Columns id, text_hash and text, and those of `keep`; the first two name a document in answers."""
    return docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("text_hash"), F.coalesce(text, F.lit("")).alias("text"), *keep)


def part_number(ids: np.ndarray, hashes: np.ndarray) -> int:
    """A number that names these documents in this order."""
    rows = mix((ids ^ hashes).view(np.uint64) + np.arange(len(ids), dtype=np.uint64))
    return int(mix(rows.sum(keepdims=True))[0] >> np.uint64(1))


def marked(lists: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Positions in a block for lists of positions in its texts; text i starts at bounds[i]."""
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return np.repeat(bounds[:-1], counts) + lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def bucket_count(docs: DataFrame) -> int:
    """Buckets for the questions; they stay small as the number of documents grows."""
    return max(_LEAST_BUCKETS, docs.count() // _DOCUMENTS_PER_BUCKET)


def _message(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(_MESSAGE)], schema=_MESSAGE)


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts by `keys`, the first first, and the number of the run of equal first keys of each sorted item."""
    order = np.lexsort(keys[::-1])
    first = keys[0][order]
    return order, np.cumsum(np.append(False, first[1:] != first[:-1])[: len(first)])


def _repeats(prints: np.ndarray, ids: np.ndarray, rows: np.ndarray, earlier: bool, within: bool) -> tuple[np.ndarray, np.ndarray]:
    """Items found before (or, without `earlier`, found twice), and one item or more to ask about for each fingerprint.

    An item was found before if a smaller id has its fingerprint or, with `within`, the same row does further up.
    """
    order, run = _runs(prints, ids, rows, np.arange(len(prints)))
    head = np.append(True, run[1:] != run[:-1])[: len(run)]
    if not earlier:
        size = np.bincount(run)
        return order[size[run] > 1], order[head]
    ids, rows = ids[order], rows[order]
    repeat_row = ~head & np.append(False, rows[1:] == rows[:-1])[: len(run)]
    least = ids[np.flatnonzero(head)][run] if len(run) else ids
    repeated = (ids > least) | (repeat_row if within else False)
    return order[repeated], order[~repeated & ~repeat_row]


def shared_places(docs: DataFrame, extract: Extract, buckets: int, marks: Column | None = None, earlier: bool = False, within: bool = False) -> DataFrame:
    """Rows (id, text_hash, places) of documents with places whose fingerprint is found elsewhere.

    `docs` comes from `keyed`. Without `earlier`, all places of a fingerprint that occurs twice
    count; with it, only those that a smaller id has too (or an earlier place in the same text,
    with `within`).
    """

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in cut(batch.column(2), _PART_BYTES):
                yield from ask_part(batch.slice(row, len(texts)))
                row += len(texts)

    def ask_part(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, hashes = (batch.column(k).to_numpy() for k in (0, 1))
        part = part_number(ids, hashes)
        # A place in the part: its text's first byte plus the place in the text.
        starts = TextBlock(batch.column(2)).starts
        prints, places, rows, row = [], [], [], 0
        for texts in cut(batch.column(2)):
            found, text, place = extract(TextBlock(texts), batch.column(3).slice(row, len(texts)))
            prints.append(found)
            rows.append(text + row)
            places.append((starts[text + row] + place).astype(np.int32))
            row += len(texts)
        prints, places, rows = map(np.concatenate, (prints, places, rows))
        repeated, asked = _repeats(prints, ids[rows], rows, earlier, within)
        yield _message([(part % buckets, part, _DOCUMENTS, hashes, ids, starts[:-1]), (part % buckets, part, _FOUND, [], [], places[repeated])])
        bucket = (prints[asked] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        names, heads = np.unique(bucket[order], return_index=True)
        yield _message([
            (b, part, _ASKED, prints[x].view(np.int64), ids[rows[x]] if earlier else [], places[x])
            for b, x in zip(names.tolist(), np.split(asked[order], heads[1:]))
        ])

    def answer(messages: pa.Table) -> pa.Table:
        asked = messages.filter(pc.equal(messages["kind"], _ASKED))
        rest = messages.filter(pc.not_equal(messages["kind"], _ASKED))
        if not asked.num_rows:
            return rest
        prints = asked["prints"].combine_chunks().flatten().to_numpy()
        part = np.repeat(asked["part"].to_numpy(), pc.list_value_length(asked["prints"]).to_numpy())
        ids = asked["ids"].combine_chunks().flatten().to_numpy() if earlier else np.zeros(len(prints), np.int64)
        places = asked["places"].combine_chunks().flatten().to_numpy()
        found, _ = _repeats(prints, ids, np.arange(len(prints)), earlier, False)
        found = found[np.argsort(part[found], kind="stable")]
        cuts = np.flatnonzero(np.diff(part[found])) + 1
        groups = [x for x in np.split(found, cuts) if len(x)]
        return pa.concat_tables([rest, pa.Table.from_batches([_message([(0, int(part[x[0]]), _FOUND, [], [], places[x]) for x in groups])])])

    def hand_out(messages: pa.Table) -> pa.Table:
        is_documents = pc.equal(messages["kind"], _DOCUMENTS)
        documents = messages.filter(is_documents).slice(0, 1)
        ids, hashes, starts = (documents[c].combine_chunks().flatten().to_numpy() for c in ("ids", "prints", "places"))
        places = np.unique(messages.filter(pc.invert(is_documents))["places"].combine_chunks().flatten().to_numpy())
        of = np.searchsorted(starts, places, "right") - 1
        rows, first = np.unique(of, return_index=True)
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(places)).astype(np.int32)), pa.array(places - starts[of]))
        return pa.Table.from_arrays([pa.array(ids[rows]), pa.array(hashes[rows]), lists], schema=_ANSWER)

    sent = docs.select("id", "text_hash", "text", (F.lit(None).cast("array<int>") if marks is None else marks).alias("marks"))
    answers = (
        sent.mapInArrow(ask, _MESSAGE_DDL)
        .groupBy("bucket").applyInArrow(answer, _MESSAGE_DDL)
        .groupBy("part").applyInArrow(hand_out, "id long, text_hash long, places array<int>")
    )
    # Repeated rows get the same answer.
    return answers.groupBy("id", "text_hash").agg(F.first("places").alias("places"))
