"""Document quality from good and bad lines.

A conditional random field labels every line good or bad by its own make-up and that of the
lines around it. The chances that lines are good, weighted by length, give the quality of the
document; a logistic curve fitted to labelled documents turns it into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from txnflow.llm.crf import Crf, fit, training_items
from txnflow.llm.textblocks import SPACE, TextBlock, group_of, mix, sums, text_function

_BINS = 12
_ASCII = np.arange(256)
#: What is counted in a line, as bytes.
_CLASSES = [
    SPACE,
    np.isin(_ASCII, list(b"abcdefghijklmnopqrstuvwxyz")),
    np.isin(_ASCII, list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
    np.isin(_ASCII, list(b"0123456789")),
    np.isin(_ASCII, list(b".,;:")),
    np.isin(_ASCII, list(b"!?")),
    np.isin(_ASCII, list(b"#*$%&|<>{}[]=_~^@/+\\")),
    _ASCII >= 128,
]
_MEASURES = len(_CLASSES) + 3
_TABLE = 3 * _MEASURES * _BINS


def _lines(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines that are not blank: their features, lengths and bounds by text."""
    starts, ends = block.spans(block.data != ord("\n"))
    words = np.searchsorted(block.words[0], ends) - np.searchsorted(block.words[0], starts)
    starts, ends, words = starts[words > 0], ends[words > 0], words[words > 0]
    bounds = np.searchsorted(starts, block.starts)
    length = ends - starts
    shares = []
    for marked in _CLASSES:
        total = np.concatenate([[0], np.cumsum(marked[block.data])])
        shares.append(np.sqrt((total[ends] - total[starts]) / length))
    keys = block.hashes(starts, ends) ^ mix(group_of(bounds))
    _, inverse, copies = np.unique(keys, return_inverse=True, return_counts=True)
    shares += [np.log2(length) / 16, np.log2(1 + length / words) / 8, np.minimum(copies[inverse] - 1, _BINS) / _BINS]
    bins = np.stack([np.minimum(s * _BINS, _BINS - 1).astype(np.int32) + k * _BINS for k, s in enumerate(shares)], 1)

    # The lines before and after; at the edges of a text the line itself stands in.
    at = np.arange(len(starts))
    text = group_of(bounds)
    earlier, later = np.maximum(at - 1, bounds[:-1][text]), np.minimum(at + 1, bounds[1:][text] - 1)
    step = _MEASURES * _BINS
    return np.concatenate([bins, bins[earlier] + step, bins[later] + 2 * step], 1), length, bounds


@dataclass
class QualityModel:
    lines: Crf
    slope: float
    offset: float

    def good_share(self, features: np.ndarray, length: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Mean chance that a line is good, by length; 0 for a text without lines."""
        good = self.lines.marginals(features, bounds)[:, 1] * length
        return sums(good, bounds) / np.maximum(sums(length, bounds), 1)

    def score(self, block: TextBlock) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.good_share(*_lines(block)) + self.offset)))


def _logistic_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression on one variable, by Newton steps with a weak prior."""
    rows, at, prior = np.stack([x, np.ones(len(x))], 1), np.zeros(2), np.diag([1e-2, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        at = at + np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + prior, rows.T @ (y - p) - prior @ at)
    return float(at[0]), float(at[1])


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = 4_000) -> QualityModel:
    """Fit the model to at most `rows` labelled documents that are not held out.

    `docs` has doc_id and text, `labels` has doc_id and label (1 good, 0 bad); each line takes
    the label of its document. If there is no such row, every text scores 0.5.
    """

    def extract(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        features, length, bounds = _lines(block)
        return np.column_stack([features, length]), bounds

    items, bounds, good = training_items(docs, labels, rows, extract)
    if not len(items):
        return QualityModel(Crf([0, 1], np.zeros((_TABLE, 2), np.float32), np.full((2, 2), 0.5)), 0.0, 0.0)
    features, length, good = items[:, :-1], items[:, -1], good.astype(int)
    lines = fit(features, good[group_of(bounds)], bounds, [0, 1], _TABLE, epochs=12, batch=2_000)
    return QualityModel(lines, *_logistic_curve(QualityModel(lines, 1.0, 0.0).good_share(features, length, bounds), good))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Chance (0 to 1) that each whole text is good. Null and empty texts score as texts with bad lines only."""
    return text_function(lambda block: pa.array(model.score(block)), "double")(text)
