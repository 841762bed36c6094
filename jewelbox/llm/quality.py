"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features, and those of the lines before and
after, speak for one or the other, and neighbouring lines tend to agree. The
chance that a line is good, given the whole text, comes from the forward and
backward sums of the chain; a document's score is their mean weighted by line
length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from jewelbox.llm.batches import in_small_batches, text_groups
from jewelbox.llm.labelled import labelled_sample
from jewelbox.llm.shingles import span_hashes

PER_CLASS = 1000  # labelled documents of each class that the model is fitted on
BATCH_BYTES = 1 << 19

_PLAIN = b".,;:'\"()-"
_KIND = np.array([0 if c in b" \t\n\r\x0b\x0c" else 1 if 65 <= c <= 90 else 2 if 97 <= c <= 122 or c >= 128 else
                  3 if 48 <= c <= 57 else 4 if c in _PLAIN else 5 for c in range(256)], np.uint8)


def line_features(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines of the texts, each line's text number, and its length in bytes."""
    lines_of = [t.count("\n") + 1 if t else 1 for t in texts]
    raw = np.frombuffer("\n".join(t or "" for t in texts).encode("utf-8", "replace") + b"\n", np.uint8)
    doc = np.repeat(np.arange(len(lines_of)), lines_of)
    ends = np.flatnonzero(raw == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = ends - starts
    kind = _KIND[raw]

    def per_line(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return (sums[ends] - sums[starts]).astype(np.float64)

    upper, lower, digit, odd = (per_line(kind == k) for k in (1, 2, 3, 5))
    letters = upper + lower
    blank = kind == 0
    word_end = ~blank[:-1] & blank[1:]  # every text ends in a line break
    word_start = np.concatenate(([~blank[0]], blank[:-1] & ~blank[1:]))
    words = per_line(word_start)
    first, last = np.flatnonzero(word_start), np.flatnonzero(word_end) + 1
    hashes = span_hashes(raw, np.concatenate((first, starts)), np.concatenate((last, ends)))
    word, line = hashes[:len(first)], hashes[len(first):]
    repeated = np.zeros(len(raw), bool)
    repeated[first[1:]] = word[1:] == word[:-1]
    trailing = np.zeros(len(raw), bool)
    trailing[:-1] = word_end & (kind[:-1] == 5)
    doubled = np.zeros(len(raw), bool)
    doubled[1:] = (kind[1:] == 5) & (kind[:-1] == 5)
    copies = pd.Series(line ^ doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).duplicated(keep=False).to_numpy()

    share = lambda part, whole: part / np.maximum(whole, 1)
    shares = np.stack([share(upper, letters), share(digit, size), share(odd, size), share(per_line(repeated), words),
                       share(per_line(trailing), words), share(per_line(doubled), size), copies & (size > 20)], axis=1)
    own = np.column_stack([shares, np.minimum(shares * 8, 1), np.log1p(size) / 8, np.log1p(words) / 6,
                           np.minimum(share(letters, words) / 12, 2), size == 0])
    same_before = np.concatenate(([False], doc[1:] == doc[:-1]))[:, None]
    before = np.vstack([np.zeros_like(own[:1]), own[:-1]]) * same_before
    after = np.vstack([own[1:], np.zeros_like(own[:1])]) * np.vstack([same_before[1:], [[False]]])
    return np.column_stack([own, before, after, np.ones(len(own))]), doc, size


def _running(steps: np.ndarray, longest: int) -> np.ndarray:
    """Running products over the last axis of 2x2 matrices, each scaled to a largest entry of 1.

    Doubling the reach of every product takes log2(longest) passes over all
    lines at once, however long the longest text.
    """
    out, reach = steps / steps.max(axis=(0, 1)), 1
    while reach < longest:
        a, b = out[..., :-reach], out[..., reach:]
        joined = np.stack([np.stack([a[i, 0] * b[0, j] + a[i, 1] * b[1, j] for j in (0, 1)]) for i in (0, 1)])
        out = np.concatenate((out[..., :reach], joined / joined.max(axis=(0, 1))), axis=2)
        reach *= 2
    return out


class LineField:
    """Weights of the chain: per feature towards good, and for each pair of neighbouring labels."""

    def __init__(self, features: int):
        self.weights = np.zeros(features)
        self.pairs = np.zeros((2, 2))

    def marginals(self, x: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chances of (bad, good) per line, and of label pairs per line and the one before it; lines come last."""
        lean = np.clip(x @ self.weights, -30, 30) / 2
        emit = np.exp(np.stack([-lean, lean]))
        starts = np.concatenate(([True], doc[1:] != doc[:-1]))
        link = np.where(starts, 1.0, np.exp(self.pairs)[..., None])
        longest = int(np.bincount(doc).max())
        # at a text's first line all rows are equal, so nothing before it counts
        forward = _running(link * emit, longest)[0]
        # seen from the end, a line's matrix leads from it to the next line
        onward = np.concatenate((link[..., 1:] * emit[:, 1:], np.ones((2, 2, 1))), axis=2)
        backward = _running(onward[..., ::-1].transpose(1, 0, 2), longest)[0, :, ::-1]
        both = forward * backward
        before = np.concatenate((np.ones((2, 1)), forward[:, :-1]), axis=1)
        pair = before[:, None] * link * (emit * backward)
        pair /= np.maximum(pair.sum(axis=(0, 1)), 1e-300)
        pair[..., starts] = 0
        return both / both.sum(axis=0), pair

    def fit(self, texts, labels: np.ndarray, rounds: int = 100, rate: float = 0.1, ridge: float = 1e-4) -> LineField:
        """Climb the likelihood of the lines' labels, each that of its document; a document counts once."""
        x, doc, size = line_features(texts)
        y = labels[doc]
        weight = np.maximum(size, 1) / np.bincount(doc, np.maximum(size, 1))[doc] / len(labels)
        linked = np.concatenate(([False], doc[1:] == doc[:-1]))
        seen = np.diag(np.bincount(y[linked], weight[linked], minlength=2))
        m, v = np.zeros(len(self.weights) + 4), np.zeros(len(self.weights) + 4)
        for n in range(1, rounds + 1):
            single, pair = self.marginals(x, doc)
            slope = np.concatenate(((weight * (y - single[1])) @ x - ridge * self.weights,
                                    (seen - pair @ weight).ravel() - ridge * self.pairs.ravel()))
            m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
            step = rate * (m / (1 - 0.9 ** n)) / (np.sqrt(v / (1 - 0.99 ** n)) + 1e-8)
            self.weights += step[:-4]
            self.pairs += step[-4:].reshape(2, 2)
        return self

    def score(self, texts) -> np.ndarray:
        x, doc, size = line_features(texts)
        weight = np.maximum(size, 1)
        return np.bincount(doc, weight * self.marginals(x, doc)[0][1]) / np.bincount(doc, weight)


def quality_scores(documents: DataFrame, labels: DataFrame, held_out: Column, per_class: int = PER_CLASS) -> DataFrame:
    """Every row of ``documents`` with ``score``, the chance (0 to 1) that its quality label is 1.

    The model is fitted on at most ``per_class`` labelled documents of each
    class (labels: doc_id, quality), drawn by hash from the rows where
    ``held_out``, a condition on labels, is false. Only the text counts. A null
    text is scored as an empty one. Without labelled rows of both classes every
    score is 0.5. A column named score is replaced.
    """
    sample = labelled_sample(documents, labels, "quality", held_out, per_class)
    if sample["y"].nunique() < 2:
        return documents.withColumn("score", F.lit(0.5))
    field = LineField(line_features([""])[0].shape[1]).fit(sample["text"], sample["y"].to_numpy())

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [field.score(group) for group in text_groups(texts, BATCH_BYTES)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return in_small_batches(documents).withColumn("score", score(F.col("text").cast("string")))
