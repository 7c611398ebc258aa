"""Remove byte strings that occur in an earlier document, found with suffix arrays.

All windows of 50 bytes that are equal also have the same smallest 20-byte piece. Runs of
windows around one such piece travel as one segment to the bucket of the piece, so equal
windows always meet. Pieces that only one document place has are never sent, and equal segments are
merged before and after they are sent. Where different ones meet, those that share a window
are joined, and the suffix array of that text brings equal windows next to each other; the
smallest document id of each such run decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.first_seen import NO_ID, bucket_count, keyed, marked, part_number, shared_places
from txnflow.llm.suffix_array import suffix_array
from txnflow.llm.textblocks import TextBlock, cut, group_of, mix, spans, struct, windows_within

WINDOW, _PIECE = 50, 20
_SPAN = WINDOW - _PIECE + 1
#: Text sorted at once, more only if the segments of one piece take more.
_SORTED_BYTES = 200_000
_PART_BYTES = 8 << 20
_LOW = np.uint64(2**24 - 1)
#: Segments overlap, so they shrink well before they are sent.
_CODEC = "zstd"

_SEGMENTS = pa.schema({"bucket": pa.int32(), "part": pa.int64(), "hashes": pa.list_(pa.int64()), "pieces": pa.list_(pa.int32()), "ids": pa.list_(pa.int64()), "places": pa.list_(pa.int32()), "sizes": pa.list_(pa.int32()), "data": pa.binary()})
_SEGMENTS_DDL = "bucket int, part long, hashes array<long>, pieces array<int>, ids array<long>, places array<int>, sizes array<int>, data binary"
_RUNS = pa.schema({"part": pa.int64(), "places": pa.list_(pa.int32()), "ids": pa.list_(pa.int64()), "hashes": pa.list_(pa.int64())})
_RUNS_DDL = "part long, places array<int>, ids array<long>, hashes array<long>"


def _pieces(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of each window, the position of its smallest piece, and the hashes of all pieces."""
    first = windows_within(block.starts, WINDOW)
    hashes = block.run_hashes(_PIECE)
    least = hashes & ~_LOW
    least |= np.arange(len(least), dtype=np.uint64) & _LOW
    reach = 1
    while reach < _SPAN:  # least piece of ever longer stretches
        step = min(reach, _SPAN - reach)
        np.minimum(least[:-step], least[step:], out=least[:-step])
        reach += step
    low = (least[first] & _LOW).astype(np.int64)
    return first, first + ((low - first) & int(_LOW)), hashes


def _anchors(block: TextBlock, _: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    _, piece, hashes = _pieces(block)
    at = piece[np.append(True, piece[1:] != piece[:-1])[: len(piece)]]  # they ascend
    text = group_of(block.starts)[at] if len(at) else at
    return hashes[at], text, at - block.starts[text]


def _segments(block: TextBlock, anchors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces, starts, ends and hashes of the runs of windows around each shared piece."""
    first, piece, hashes = _pieces(block)
    shared = np.zeros(len(block.data) + 1, bool)
    shared[marked(anchors, block.starts)] = True
    near = shared[piece]
    first, piece = first[near], piece[near]
    new = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (first[1:] != first[:-1] + 1))[: len(first)])
    last = np.append(new[1:], len(first))[: len(new)] - 1
    starts, ends = first[new], first[last] + WINDOW
    return hashes[piece[new]], starts, ends, block.hashes(starts, ends)


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def _known(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Marks the segments that a smaller id has too among these."""
    order = np.lexsort([owner, hashes])
    head = np.append(True, hashes[order[1:]] != hashes[order[:-1]])[: len(order)]
    least = order[np.flatnonzero(head)][np.cumsum(head) - 1]
    sizes = ends - starts
    later = (owner[order] > owner[least]) & (sizes[order] == sizes[least])
    order, least = order[later], least[later]
    known = np.zeros(len(owner), bool)
    if len(order):
        differs = _gather(data, starts[order], sizes[order]) != _gather(data, starts[least], sizes[order])
        known[order] = ~np.logical_or.reduceat(differs, np.cumsum(sizes[order]) - sizes[order])
    return known


def _shared_stretches(texts: list[bytes]) -> np.ndarray:
    """For each text, its first window that occurs twice in all texts, and the one after its last; equal if it has none."""
    block = TextBlock(pa.array(texts, pa.large_binary()))
    first = windows_within(block.starts, WINDOW)
    _, kind, count = np.unique(block.hashes(first, first + WINDOW), return_inverse=True, return_counts=True)
    shared = first[count[kind] > 1]
    bounds = np.searchsorted(shared, block.starts)
    out = np.zeros((len(texts), 2), np.int64)
    some = np.flatnonzero(np.diff(bounds))
    out[some] = np.stack([shared[bounds[some]], shared[bounds[some + 1] - 1] + 1], 1) - block.starts[some, None]
    return out


def _least_ids(texts: list[bytes], ids: list[np.ndarray]) -> list[np.ndarray]:
    """For each window of each text, the least of the `ids` at equal windows; every window comes with one."""
    sizes = np.array([len(t) + 1 for t in texts])
    joined = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 1
    ends = np.cumsum(sizes)
    joined[ends - 1] = 1
    by_place = np.zeros(len(joined), np.int64)
    for end, size, i in zip(ends, sizes, ids):
        by_place[end - size : end - WINDOW] = i
    order = suffix_array(joined)
    order = order[order + WINDOW < np.repeat(ends, sizes)[order]]
    windows = np.lib.stride_tricks.sliding_window_view(joined.astype(np.int16), WINDOW)
    new = np.append(True, (windows[order[1:]] != windows[order[:-1]]).any(axis=1))
    by_place[order] = np.minimum.reduceat(by_place[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    return [by_place[end - size : end - WINDOW] for end, size in zip(ends, sizes)]


class _Sorter:
    """Collects stretches of text and sorts many at once; `found` gets the least id of each of their windows."""

    def __init__(self, found: np.ndarray) -> None:
        self.found, self.size = found, 0
        self.texts: list[bytes] = []
        self.ids: list[np.ndarray] = []
        self.asked: list[tuple[int, int, int, int]] = []

    def add(self, stretches: list[bytes], ids: list[int], places: list[int]) -> None:
        """Stretches around one piece, the least id that has each, and where their windows are in `found`."""
        least: dict[bytes, int] = {}
        for text, i in zip(stretches, ids):
            least[text] = min(i, least.get(text, NO_ID))
        if len(least) == 1:
            for text, place in zip(stretches, places):
                self.found[place : place + len(text) - WINDOW + 1] = least[text]
            return
        # What lies within the longest stretch is sorted as a part of it.
        longest = max(least, key=len)
        at = {}
        of_longest = np.full(len(longest) - WINDOW + 1, least[longest])
        for text, i in least.items():
            start = longest.find(text)
            if start >= 0:
                at[text] = len(self.texts), start
                part = of_longest[start : start + len(text) - WINDOW + 1]
                np.minimum(part, i, out=part)
        self._sort_later(longest, of_longest)
        for text, i in least.items():
            if text not in at:
                at[text] = len(self.texts), 0
                self._sort_later(text, np.full(len(text) - WINDOW + 1, i))
        self.asked += [(*at[text], len(text) - WINDOW + 1, place) for text, place in zip(stretches, places)]
        if self.size > _SORTED_BYTES:
            self.sort()

    def _sort_later(self, text: bytes, ids: np.ndarray) -> None:
        self.texts.append(text)
        self.ids.append(ids)
        self.size += len(text)

    def sort(self) -> None:
        if self.texts:
            least = _least_ids(self.texts, self.ids)
            for text, start, n, place in self.asked:
                self.found[place : place + n] = least[text][start : start + n]
        self.texts, self.ids, self.asked, self.size = [], [], [], 0


def _found_before(messages: pa.Table) -> pa.Table:
    """Runs (start, number) of windows that a smaller id has too, by part."""
    pieces, ids, places, sizes = (messages[c].combine_chunks().flatten().to_numpy() for c in ("pieces", "ids", "places", "sizes"))
    part = np.repeat(messages["part"].to_numpy(), pc.list_value_length(messages["pieces"]).to_numpy())
    lengths = np.diff(np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(pc.list_value_length(messages["sizes"]).to_numpy()))])
    data = b"".join(pa.decompress(d, int(n), _CODEC, asbytes=True) for d, n in zip(messages["data"].to_pylist(), lengths))
    ends = np.cumsum(sizes)
    numbers: dict[bytes, int] = {}
    kind = np.array([numbers.setdefault(data[e - s : e], len(numbers)) for e, s in zip(ends.tolist(), sizes.tolist())])
    texts = list(numbers)
    least, piece_of = np.full(len(texts), NO_ID), np.zeros(len(texts), np.int64)
    np.minimum.at(least, kind, ids)
    piece_of[kind] = pieces

    # The least id of each window of each text. Only where different segments share a piece, and a window, is there anything to sort.
    windows = np.array([len(t) for t in texts]) - WINDOW + 1
    first = np.cumsum(windows) - windows
    found = np.repeat(least, windows)
    order = np.argsort(piece_of, kind="stable")
    stretch = _shared_stretches(texts)
    order = order[stretch[order, 0] < stretch[order, 1]]
    compared = np.zeros(len(texts), bool)
    sorter = _Sorter(found)
    for group in np.split(order, np.flatnonzero(np.diff(piece_of[order])) + 1):
        if len(group) > 1:
            compared[group] = True
            bounds = stretch[group].tolist()
            sorter.add([texts[i][a : b + WINDOW - 1] for i, (a, b) in zip(group.tolist(), bounds)], least[group].tolist(), (first[group] + stretch[group, 0]).tolist())
    sorter.sort()

    plain = ~compared[kind] & (ids > least[kind])
    several = np.flatnonzero(compared[kind])
    of = kind[several]
    bounds = np.append(0, np.cumsum(windows[of]))
    begin, end = spans(_gather(found, first[of], windows[of]) < np.repeat(ids[several], windows[of]), bounds)
    row = np.searchsorted(bounds, begin, "right") - 1
    runs = np.concatenate([
        np.stack([part[plain], places[plain], sizes[plain] - WINDOW + 1], 1),
        np.stack([part[several[row]], places[several[row]] + begin - bounds[row], end - begin], 1),
    ])
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    groups = [g for g in np.split(runs, np.flatnonzero(np.diff(runs[:, 0])) + 1) if len(g)]
    return pa.Table.from_pylist([{"part": int(g[0, 0]), "places": g[:, 1:].ravel(), "ids": [], "hashes": []} for g in groups], _RUNS)


def _hand_out(messages: pa.Table) -> pa.Table:
    """Removed bytes (start, end, start, ...) of each document of a part."""
    is_documents = pc.greater(pc.list_value_length(messages["ids"]), 0)
    documents = messages.filter(is_documents).slice(0, 1)
    ids, hashes, starts = (documents[c].combine_chunks().flatten().to_numpy() for c in ("ids", "hashes", "places"))
    runs = messages.filter(pc.invert(is_documents))["places"].combine_chunks().flatten().to_numpy().reshape(-1, 2).astype(np.int64)
    of = np.searchsorted(starts, runs[:, 0], "right") - 1
    rows, count = np.unique(of, return_counts=True)
    order = np.argsort(runs[:, 0], kind="stable")
    pairs = np.stack([runs[:, 0] - starts[of], runs.sum(axis=1) + WINDOW - 1 - starts[of]], 1)[order]
    bounds = np.append(0, np.cumsum(count)) * 2
    lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(pairs.ravel().astype(np.int32)))
    return pa.Table.from_arrays([pa.array(ids[rows]), pa.array(hashes[rows]), lists], ["id", "text_hash", "removed"])


def _cut_out(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Each text without these bytes."""
    parts, row = [], 0
    for part in cut(texts):
        block, spans = TextBlock(part), removed.slice(row, len(part))
        row += len(part)
        change = np.zeros(len(block.data) + 1, np.int64)
        edges = marked(spans, block.starts)
        np.add.at(change, edges[::2], 1)
        np.add.at(change, edges[1::2], -1)
        gone = np.cumsum(change[:-1]) > 0
        starts, _ = block.spans(gone)
        total = np.concatenate([[0], np.cumsum(gone)])[block.starts]
        left = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer((block.starts - total).astype(np.int32)), pa.py_buffer(block.data[~gone])])
        parts.append(struct(n_bytes=np.diff(block.starts), n_removed=np.diff(total), n_spans=np.diff(np.searchsorted(starts, block.starts)), kept=left))
    return pa.concat_arrays(parts)


def _later_copies(docs: DataFrame) -> DataFrame:
    """Rows (id, text_hash, removed) of texts that a smaller id has as a whole: all their bytes go."""
    texts = docs.select("id", "text_hash", F.octet_length("text").alias("size"), F.unhex(F.sha2("text", 256)).alias("digest")).where(F.col("size") >= WINDOW)
    least = texts.groupBy("digest").agg(F.min("id").alias("least"), F.max("id").alias("last")).where("least < last")
    later = texts.join(least, "digest").where("id > least")
    return later.select("id", "text_hash", F.array(F.lit(0), "size").alias("removed"))


def remove_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (stretches removed) and kept, the bytes that are left.

    A byte of the UTF-8 text goes if it lies in a string of `WINDOW` bytes that also starts in a
    document with a smaller doc_id. Strings are judged on the input and never cross documents.
    Null ids count as the greatest; documents that share an id don't remove anything from each
    other. A null text counts as empty. What is left of a text may end within a character.
    """
    docs = keyed(docs, doc_id, text)
    buckets = bucket_count(docs)
    copies = _later_copies(docs)
    # What a later copy holds is in the first one too, so only that one is compared with other texts.
    first = docs.join(copies.hint("shuffle_hash"), ["id", "text_hash"], "left_anti")
    anchors = shared_places(first, _anchors, buckets)
    near = first.join(anchors.hint("shuffle_hash"), ["id", "text_hash"])

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in cut(batch["text"], _PART_BYTES):
                rows = batch.slice(row, len(texts))
                row += len(texts)
                yield send_part(rows)

    def send_part(rows: pa.RecordBatch) -> pa.RecordBatch:
        ids, hashes = rows["id"].to_numpy(), rows["text_hash"].to_numpy()
        whole = TextBlock(rows["text"])
        pieces, starts, ends, prints, row = [], [], [], [], 0
        for texts in cut(rows["text"]):
            piece, start, end, print_ = _segments(TextBlock(texts), rows["places"].slice(row, len(texts)))
            pieces.append(piece)
            starts.append(start + whole.starts[row])
            ends.append(end + whole.starts[row])
            prints.append(print_)
            row += len(texts)
        pieces, starts, ends, prints = map(np.concatenate, (pieces, starts, ends, prints))
        owner = ids[np.searchsorted(whole.starts, starts, "right") - 1]
        known = _known(whole.data, starts, ends, prints, owner)
        runs = np.stack([starts[known], (ends - starts)[known] - WINDOW + 1], 1)
        part = part_number(ids, hashes)
        nothing = {"part": part, "hashes": [], "pieces": [], "ids": [], "places": [], "sizes": [], "data": b""}
        out = [
            nothing | {"bucket": -1, "hashes": hashes, "ids": ids, "places": whole.starts[:-1].astype(np.int32)},
            nothing | {"bucket": -1, "places": runs.ravel().astype(np.int32)},
        ]
        asked = np.flatnonzero(~known)
        bucket = (mix(pieces[asked]) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        names, heads = np.unique(bucket[order], return_index=True)
        for b, x in zip(names.tolist(), np.split(asked[order], heads[1:])):
            sizes = ends[x] - starts[x]
            # Half of a piece's hash is enough to tell which segments may share windows.
            out.append(nothing | {"bucket": b, "pieces": pieces[x].astype(np.uint32).view(np.int32), "ids": owner[x], "places": starts[x].astype(np.int32),
                                  "sizes": sizes.astype(np.int32), "data": pa.compress(_gather(whole.data, starts[x], sizes), _CODEC, asbytes=True)})
        return pa.RecordBatch.from_pylist(out, _SEGMENTS)

    def answer(messages: pa.Table) -> pa.Table:
        if messages["bucket"][0].as_py() >= 0:
            return _found_before(messages)
        return pa.Table.from_arrays([messages["part"], messages["places"], messages["ids"], messages["hashes"]], schema=_RUNS)

    # The lists of documents have the bucket -1; their part keeps them from meeting in one task.
    removed = (
        near.select("id", "text_hash", "text", "places").mapInArrow(send, _SEGMENTS_DDL)
        .groupBy("bucket", F.when(F.col("bucket") < 0, F.col("part")).alias("apart")).applyInArrow(answer, _RUNS_DDL)
        .groupBy("part").applyInArrow(_hand_out, "id long, text_hash long, removed array<int>").union(copies)
        .groupBy("id", "text_hash").agg(F.first("removed").alias("removed"))
    )
    found = docs.join(removed.hint("shuffle_hash"), ["id", "text_hash"], "left")
    left = F.arrow_udf(_cut_out, "n_bytes long, n_removed long, n_spans long, kept binary")(F.col("text"), F.col("removed"))
    return found.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), left.alias("left")).select("doc_id", "left.*")
