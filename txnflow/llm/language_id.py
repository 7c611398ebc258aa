"""Language identification word by word, for texts that may switch language within a sentence.

A conditional random field labels every word by its lexicon entry, affixes and letter n-grams
and by the languages of its neighbours. The language of a text is the one that most of its
letters are likely to be in.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.crf import Crf, fit, training_items
from txnflow.llm.textblocks import TextBlock, group_of, struct, text_function

_TABLE = 1 << 18
#: Words taken from one text before the training data goes on with another, so that the model sees languages change.
_STRETCH = 60

#: Letters in lower case, everything else blank. Bytes from 128 on are parts of letters beyond ASCII.
_LETTER = np.full(256, 0x20, np.uint8)
_LETTER[ord("a") : ord("z") + 1] = _LETTER[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER[128:] = np.arange(128, 256)


def _letters(block: TextBlock) -> TextBlock:
    """The same texts with only their letters, in lower case."""
    data = _LETTER[block.data]
    capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)  # À to Þ in UTF-8
    data[1:][capital] += 0x20
    return block.replace(data)


def _features(block: TextBlock) -> np.ndarray:
    """Per word: lexicon, prefixes and suffixes of two and three bytes, three inner trigrams."""
    starts, ends = block.words
    spans = [(starts, ends)]
    spans += [(starts, np.minimum(starts + n, ends)) for n in (2, 3)]
    spans += [(np.maximum(ends - n, starts), ends) for n in (2, 3)]
    spans += [(np.minimum(starts + k, ends), np.minimum(starts + k + 3, ends)) for k in (1, 2, 3)]
    kinds = (0, 1, 2, 3, 4, 5, 5, 5)
    return np.stack([((block.hashes(*span) >> np.uint64(8)) + np.uint64(kind * 7919)) % np.uint64(_TABLE) for kind, span in zip(kinds, spans)], 1).astype(np.int32)


def train_language_model(docs: DataFrame, rows: int = 3_000) -> Crf:
    """Fit the model to the non-null `lang` of at most `rows` documents that are not held out.

    `docs` has doc_id, text and lang. If there is no such row, the model knows no language.
    """

    def extract(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        block = _letters(block)
        return _features(block), block.word_bounds

    features, starts, languages = training_items(docs, docs.select("doc_id", F.col("lang").alias("label")), rows, extract)
    if not len(features):
        return Crf([None], np.zeros((_TABLE, 1), np.float32), np.ones((1, 1)))
    names, labels = np.unique(languages.astype(str), return_inverse=True)
    text = group_of(starts)
    stretch = np.flatnonzero(np.diff(text, prepend=-1) | (np.arange(len(text)) % _STRETCH == 0))
    order = np.random.default_rng(3).permutation(len(stretch))
    ends = np.append(stretch[1:], len(text))
    words = np.concatenate([np.arange(stretch[i], ends[i], dtype=np.int32) for i in order])
    bounds = np.unique(np.append(np.arange(0, len(words), 500), len(words)))
    return fit(features[words], labels[text[words]], bounds, names.tolist(), _TABLE)


def identify_language(text: Column, model: Crf) -> Column:
    """Struct of language and score (share of the letters, 0 to 1) of each whole text.

    Texts without a letter, empty and null ones are `und` with score 0. The language is null if
    the model knows none.
    """

    def label(block: TextBlock) -> pa.Array:
        block = _letters(block)
        starts, ends = block.words
        bounds = block.word_bounds
        weighted = model.marginals(_features(block), bounds) * (ends - starts)[:, None]
        total = np.concatenate([np.zeros((1, len(model.labels))), np.cumsum(weighted, axis=0)])
        share = total[bounds[1:]] - total[bounds[:-1]]
        best = share.argmax(axis=1)
        score = share[np.arange(len(best)), best] / np.maximum(share.sum(axis=1), 1e-9)
        return struct(language=pa.array(model.labels, pa.string()).take(pa.array(best)), score=score.clip(0, 1))

    found = text_function(label, "language string, score double")(text)
    unknown = F.struct(F.lit("und").alias("language"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False)), found).otherwise(unknown)
