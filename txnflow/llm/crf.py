"""A linear-chain conditional random field over items with a fixed number of hashed features.

The score of a label is the sum of one weight per feature; `transitions[i, j]` is the chance
that label j follows label i. Forward-backward runs on all sequences of a block at once: they
are cut into segments, the transfer matrices of whole segments link the segments of a long
sequence, and then every segment is filled in step by step together with all others.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.textblocks import TextBlock, text_function

_SEGMENT = 32
#: Items that are learned from together when a document has too many.
_STRETCH = 50


@dataclass
class Crf:
    labels: list
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Chance of each label for each item; sequence i has the items bounds[i] to bounds[i + 1]."""
        return _posteriors(_scores(self.weights, features), bounds, self.transitions)[0]


def _scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    total = weights[features[:, 0]].copy()
    for k in range(1, features.shape[1]):
        total += weights[features[:, k]]
    return total


def _scaled(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def _posteriors(scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Marginals, and per item what the items before it say of the previous label, and what it and the later ones say of its own."""
    n_labels = scores.shape[1]
    sizes = np.diff(bounds)
    segments = -(-sizes // _SEGMENT)
    first = np.concatenate([[0], np.cumsum(segments)])
    start = np.repeat(bounds[:-1], segments) + _SEGMENT * (np.arange(first[-1]) - np.repeat(first[:-1], segments))
    slot = (np.repeat(first[:-1], sizes) * _SEGMENT) + np.arange(len(scores)) - np.repeat(bounds[:-1], sizes)

    # Places after the end of a sequence say nothing: all labels are alike there.
    likely = np.ones((len(start) * _SEGMENT, n_labels))
    likely[slot] = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-30
    likely = likely.reshape(-1, _SEGMENT, n_labels).transpose(1, 0, 2).copy()

    whole = np.broadcast_to(np.eye(n_labels), (len(start), n_labels, n_labels))
    for place in likely:
        whole = (whole @ transitions) * place[:, None, :]
        whole /= whole.max(axis=(1, 2), keepdims=True)
    before = np.full((len(start), n_labels), 1 / n_labels)
    after = np.full((len(start), n_labels), 1 / n_labels)
    by_length = np.argsort(-segments, kind="stable")
    counts = np.searchsorted(-segments[by_length], -np.arange(1, segments.max(initial=0)), "left")
    for k, more in enumerate(counts):
        at = first[by_length[:more]] + k
        before[at + 1] = _scaled(np.einsum("si,sij->sj", before[at], whole[at]))
    for k, more in reversed(list(enumerate(counts))):
        at = first[by_length[:more]] + k
        after[at] = _scaled(np.einsum("sij,sj->si", whole[at + 1], after[at + 1]))

    forward, backward = np.empty_like(likely), np.empty_like(likely)
    for k, place in enumerate(likely):
        forward[k] = before
        before = _scaled((before @ transitions) * place)
    for k in reversed(range(_SEGMENT)):
        backward[k] = likely[k] * after
        after = _scaled(backward[k] @ transitions.T)
    forward = forward.transpose(1, 0, 2).reshape(-1, n_labels)[slot]
    backward = backward.transpose(1, 0, 2).reshape(-1, n_labels)[slot]
    return _scaled((forward @ transitions) * backward), forward, backward


def fit(
    features: np.ndarray, labels: np.ndarray, bounds: np.ndarray, names: list, n_features: int, epochs: int = 4, batch: int = 20_000, rate: float = 0.3
) -> Crf:
    """Fit weights and transitions by adaptive gradient steps on the conditional likelihood."""
    n_labels = len(names)
    weights = np.zeros((n_features, n_labels), np.float32)
    squares = np.full((n_features, n_labels), 1e-2, np.float32)
    moves = np.eye(n_labels) * 2.0
    rng = np.random.default_rng(7)
    cuts = np.unique(np.concatenate([bounds[np.searchsorted(bounds, np.arange(0, bounds[-1], batch))], [bounds[-1]]]))
    for _ in range(epochs):
        for k in rng.permutation(len(cuts) - 1):
            low, high = cuts[k], cuts[k + 1]
            x, y = features[low:high], np.eye(n_labels)[labels[low:high]]
            own = bounds[(bounds >= low) & (bounds <= high)] - low
            transitions = _scaled(np.exp(moves))
            chance, forward, backward = _posteriors(_scores(weights, x), own, transitions)
            step = (y - chance).astype(np.float32)
            slope = np.stack([np.bincount(x.ravel(), np.repeat(step[:, c], x.shape[1]), n_features) for c in range(n_labels)], 1) / np.sqrt(len(x))
            squares += slope**2
            weights += rate * (slope / np.sqrt(squares) - 1e-3 * weights)

            inside = np.ones(len(x), bool)
            inside[own[:-1][np.diff(own) > 0]] = False
            pairs = forward[:, :, None] * transitions * backward[:, None, :]
            pairs = (pairs / pairs.sum(axis=(1, 2), keepdims=True))[inside].sum(0)
            seen = y[:-1][inside[1:]].T @ y[1:][inside[1:]]
            excess = (seen - pairs) / max(1, inside.sum())
            moves += 20 * (excess - transitions * excess.sum(axis=1, keepdims=True))
    return Crf(names, weights, _scaled(np.exp(moves)))


def held_out(doc_id: Column) -> Column:
    """Marks the fifth of all documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def training_items(
    docs: DataFrame, labelled: DataFrame, rows: int, extract: Callable[[TextBlock], tuple[np.ndarray, np.ndarray]], per_document: int = 500
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Items to learn from: their features, the bounds of each document, and the label of each document.

    `labelled` has doc_id and label. At most `rows` documents are picked by a hash of their id, held-out
    ones left out. `extract` gives features and bounds of the items of some texts. It runs in tasks, and
    at most `per_document` items of a document, in stretches spread over the text, leave them.
    """
    picked = (
        labelled.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    )

    def items(block: TextBlock) -> pa.Array:
        features, bounds = extract(block)
        found = []
        for low, high in zip(bounds[:-1], bounds[1:]):
            every = -(-(high - low) // per_document)
            found.append(features[low:high][np.arange(high - low) // _STRETCH % max(every, 1) == 0].astype(np.int32))
        return pa.array([x.tobytes() for x in found], pa.binary())

    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").where(F.length("text") > 0)
    sample = texts.select("doc_id", "label", text_function(items, "binary")(F.col("text")).alias("items")).orderBy("doc_id", "label", "items").limit(rows).toArrow()
    width = extract(TextBlock(pa.array([""])))[0].shape[1]
    features = np.frombuffer(b"".join(x.as_buffer() for x in sample["items"]), np.int32).reshape(-1, width)
    sizes = pc.binary_length(sample["items"]).to_numpy() // (4 * width)
    return features, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), sample["label"].to_numpy()
