"""Toxicity from a bidirectional gated recurrent network with attention pooling.

A text is read in overlapping windows of words. Each word enters as a vector
for the whole word plus the mean of vectors for its character sequences, so
that inflected and unseen forms of a word resemble it. The network reads a
window in both directions; attention weighs its words. The highest window
decides about the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from jewelbox.llm.batches import in_small_batches, text_groups
from jewelbox.llm.decontamination import plain_words
from jewelbox.llm.labelled import labelled_sample
from jewelbox.llm.shingles import span_hashes

MOST_BYTES = 4_000_000  # text of each class that the network is fitted on
PER_CLASS = 1200  # labelled documents of each class that the network is fitted on
WINDOW, STRIDE = 32, 16  # words of a window, and from one window's start to the next: some window holds any 17 words whole
BUCKETS = 1 << 16  # vectors for words, and as many for character sequences
WIDTH, STATE = 12, 12
SEQUENCES = (4, 5)  # bytes of a character sequence; a word's ends count as spaces
BATCH_CHARS = 1 << 19
TOGETHER = 4096  # windows read side by side


class Words:
    """The distinct words of some texts and, window by window, where they stand (0: no word)."""

    def __init__(self, texts):
        tokens = [plain_words(t) for t in texts]
        counts = np.array([len(t) for t in tokens])
        raw = np.frombuffer(b" " + b" ".join(w for t in tokens for w in t) + b" ", np.uint8)
        gaps = np.flatnonzero(raw == 32)
        starts, ends = gaps[:-1] + 1, gaps[1:]
        if not counts.sum():
            starts = ends = starts[:0]
        _, first, places = np.unique(span_hashes(raw, starts, ends), return_index=True, return_inverse=True)
        self._features(raw, starts[first], ends[first])

        per_text = np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1)
        self.text = np.repeat(np.arange(len(counts)), per_text)
        number = np.arange(len(self.text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        inside = number[:, None] * STRIDE + np.arange(WINDOW)
        at = (np.cumsum(counts) - counts)[self.text][:, None] + inside
        padded = np.concatenate((places + 1, [0]))
        self.windows = np.where(inside < counts[self.text][:, None], padded[np.minimum(at, len(places))], 0)

    def _features(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Bucket numbers of each distinct word and of its character sequences."""
        self.whole = (span_hashes(raw, starts, ends) % BUCKETS).astype(np.int64)
        owner, parts = [], []
        for n in SEQUENCES:
            count = np.maximum(ends - starts + 2 - n + 1, 0)
            word = np.repeat(np.arange(len(starts)), count)
            begin = starts[word] - 1 + np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
            owner.append(word)
            parts.append((span_hashes(raw, begin, begin + n) % BUCKETS).astype(np.int64))
        owner, parts = np.concatenate(owner), np.concatenate(parts)
        order = np.argsort(owner, kind="stable")
        self.owner, self.parts = owner[order], parts[order]
        self.part_counts = np.bincount(self.owner, minlength=len(starts))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _gathered(places: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows that share a place, as a table of ``size`` rows."""
    out = np.zeros((size, rows.shape[1]), np.float32)
    if len(places):
        order = np.argsort(places, kind="stable")
        there = places[order]
        starts = np.flatnonzero(np.concatenate(([True], there[1:] != there[:-1])))
        out[there[starts]] = np.add.reduceat(rows[order], starts)
    return out


class Network:
    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.normal(size=shape) * scale).astype(np.float32)
        self.p = {"whole": draw(BUCKETS, WIDTH, scale=0.1), "parts": draw(BUCKETS, WIDTH, scale=0.1),
                  "attend": draw(2 * STATE, scale=0.1), "out": draw(2 * STATE, scale=0.3), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.p |= {f"in_{side}": draw(WIDTH, 3 * STATE, scale=WIDTH ** -0.5), f"add_{side}": np.zeros(3 * STATE, np.float32),
                       f"state_{side}": draw(STATE, 3 * STATE, scale=STATE ** -0.5)}
        self.scale, self.many, self.shift = 1.0, 0.0, 0.0  # from the highest window to the chance for a text
        self.lowest = -8.0  # stands for the windows of a text without words

    def vectors(self, words: Words) -> np.ndarray:
        total = np.zeros((len(words.whole) + 1, WIDTH), np.float32)
        if len(words.whole):
            sums = np.zeros((len(words.whole), WIDTH), np.float32)
            has = words.part_counts > 0
            starts = (np.cumsum(words.part_counts) - words.part_counts)[has]
            if len(starts):
                sums[has] = np.add.reduceat(self.p["parts"][words.parts], starts)
            total[1:] = self.p["whole"][words.whole] + sums / np.maximum(words.part_counts, 1)[:, None]
        return total

    def _read(self, side: str, given: np.ndarray, windows: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each word, in the order of the window; a place without a word clears the state."""
        h = np.zeros((len(windows), STATE), np.float32)
        states = np.empty((WINDOW, len(windows), STATE), np.float32)
        for t in range(WINDOW) if side == "f" else range(WINDOW - 1, -1, -1):
            x, g = given[windows[:, t]], h @ self.p[f"state_{side}"]
            gates = _sigmoid(x[:, :2 * STATE] + g[:, :2 * STATE])
            z, r, own = gates[:, :STATE], gates[:, STATE:], g[:, 2 * STATE:]
            new = np.tanh(x[:, 2 * STATE:] + r * own)
            there = (windows[:, t] > 0)[:, None]
            if keep is not None:
                keep.append((t, h, z, r, own, new, there))
            h = (new + z * (h - new)) * there
            states[t] = h
        return states

    def _pool(self, windows: np.ndarray, given: dict[str, np.ndarray], keep: dict[str, list] | None = None):
        states = np.concatenate([self._read(s, given[s], windows, keep and keep[s]) for s in "fb"], axis=2)
        lean = np.where(windows.T > 0, states @ self.p["attend"], -1e9)
        lean[0, (windows == 0).all(axis=1)] = 0
        attention = np.exp(lean - lean.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tw,twh->wh", attention, states)
        return states, attention, pooled, pooled @ self.p["out"] + self.p["bias"][0]

    def _given(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        return {s: vectors @ self.p[f"in_{s}"] + self.p[f"add_{s}"] for s in "fb"}

    def read(self, words: Words) -> np.ndarray:
        """Log odds of every window."""
        given = self._given(self.vectors(words))
        return np.concatenate([self._pool(words.windows[i:i + TOGETHER], given)[3]
                               for i in range(0, len(words.windows), TOGETHER)])

    def slopes(self, words: Words, rows: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the weighted log loss over some windows, by hand through time."""
        windows, vectors = words.windows[rows], self.vectors(words)
        keep: dict[str, list] = {"f": [None], "b": [None]}
        states, attention, pooled, odds = self._pool(windows, self._given(vectors), keep)
        d_odds = ((_sigmoid(odds) - y) * weight).astype(np.float32)
        d_pooled = d_odds[:, None] * self.p["out"]
        d_attention = np.einsum("wh,twh->tw", d_pooled, states)
        d_lean = attention * (d_attention - (attention * d_attention).sum(axis=0))
        d_states = attention[..., None] * d_pooled + d_lean[..., None] * self.p["attend"]
        out = {"out": pooled.T @ d_odds, "bias": d_odds.sum(keepdims=True), "attend": np.einsum("tw,twh->h", d_lean, states)}
        d_vectors = np.zeros_like(vectors)
        for k, side in enumerate("fb"):
            d_h = np.zeros((len(windows), STATE), np.float32)
            d_state = np.zeros_like(self.p[f"state_{side}"])
            d_inputs = np.empty((WINDOW, len(windows), 3 * STATE), np.float32)
            for t, h, z, r, own, new, there in reversed(keep[side][1:]):
                d_h = (d_h + d_states[t, :, k * STATE:(k + 1) * STATE]) * there
                d_new = d_h * (1 - z) * (1 - new ** 2)
                d_z, d_r = d_h * (h - new) * z * (1 - z), d_new * own * r * (1 - r)
                d_g = np.concatenate((d_z, d_r, d_new * r), axis=1)
                d_inputs[t] = np.concatenate((d_z, d_r, d_new), axis=1)
                d_state += h.T @ d_g
                d_h = d_h * z + d_g @ self.p[f"state_{side}"].T
            d_given = _gathered(windows.T.ravel(), d_inputs.reshape(-1, 3 * STATE), len(vectors))
            out |= {f"state_{side}": d_state, f"in_{side}": vectors.T @ d_given, f"add_{side}": d_given.sum(axis=0)}
            d_vectors += d_given @ self.p[f"in_{side}"].T
        d_words = d_vectors[1:]
        shares = (d_words / np.maximum(words.part_counts, 1)[:, None])[words.owner]
        out["whole"] = _gathered(words.whole, d_words, BUCKETS)
        out["parts"] = _gathered(words.parts, shares, BUCKETS)
        return out

    def fit(self, texts, labels: np.ndarray, steps: int = 100, seed: int = 5) -> Network:
        """Fit on documents' labels: a toxic text is judged by its highest window, a clean one by windows drawn from all."""
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(labels))
        many = max(1, len(order) // 120, sum(map(len, texts)) // BATCH_CHARS)
        batches = [(Words([texts[i] for i in part]), labels[part]) for part in np.array_split(order, many)]
        known = self._lean(batches)
        m = {k: np.zeros_like(v) for k, v in self.p.items()}
        v = {k: np.zeros_like(v) for k, v in self.p.items()}
        for n in range(1, steps + 1):
            words, y = batches[(n - 1) % len(batches)]
            toxic = y[words.text] == 1
            # the first time round any window of a toxic text may be taken for the toxic one
            chance = self.read(words) + rng.gumbel(size=len(toxic)) * (2 if n <= len(batches) else 0.1)
            top = pd.Series(chance).groupby(words.text).idxmax().to_numpy()
            clean = np.flatnonzero(~toxic)
            hard = clean[np.argsort(-chance[clean])[:100]]
            rows = np.unique(np.concatenate((top, hard, rng.permutation(clean)[:200])))
            own = y[words.text[rows]]
            weight = np.where(own == 1, 0.5 / max(1, own.sum()), 0.5 / max(1, (own == 0).sum()))
            for k, slope in self.slopes(words, rows, own, weight).items():
                m[k] = 0.9 * m[k] + 0.1 * slope
                v[k] = 0.99 * v[k] + 0.01 * slope ** 2
                step = m[k] / (1 - 0.9 ** n) / (np.sqrt(v[k] / (1 - 0.99 ** n)) + 1e-6)
                self.p[k] = self.p[k] * (1 - 1e-4) - np.float32(0.01) * (step * known.get(k, 1)).astype(np.float32)
        return self

    def _lean(self, batches: list[tuple[Words, np.ndarray]]) -> dict[str, np.ndarray]:
        """Start the first number of each vector at how far its bucket's toxic texts exceed their usual share.

        Returns which vectors enough texts hold to be fitted.
        """
        known = {}
        share = np.concatenate([y for _, y in batches]).mean()
        for name in ("whole", "parts"):
            toxic, every = np.zeros(BUCKETS), np.zeros(BUCKETS)
            for words, y in batches:
                text, place = np.repeat(words.text, WINDOW), words.windows.ravel()
                text, place = text[place > 0], place[place > 0] - 1
                if name == "whole":
                    bucket = words.whole[place]
                else:
                    starts = np.cumsum(words.part_counts) - words.part_counts
                    count = words.part_counts[place]
                    text = np.repeat(text, count)
                    bucket = words.parts[np.repeat(starts[place] - np.cumsum(count) + count, count) + np.arange(len(text))]
                pairs = np.unique(text * BUCKETS + bucket)
                every += np.bincount(pairs % BUCKETS, minlength=BUCKETS)
                toxic += np.bincount(pairs % BUCKETS, y[pairs // BUCKETS], minlength=BUCKETS)
            # what hardly any text holds says nothing yet, and must not be learnt by heart
            known[name] = (every >= 3)[:, None]
            self.p[name] *= known[name]
            self.p[name][:, 0] = known[name][:, 0] * np.clip((toxic - share * every) / np.sqrt(share * (1 - share) * every + 1), -6, 6) / 2
        return known

    def calibrate(self, texts, labels: np.ndarray, weight: np.ndarray) -> Network:
        """Logistic regression of labels on the highest window and the number of windows."""
        top, many = self._highest(texts)
        self.lowest = top.min()
        x, w = np.stack([top, many, np.ones(len(top))], axis=1), np.array([1.0, 0.0, 0.0])
        loss = lambda w: weight @ np.logaddexp(0, np.where(labels == 1, -1, 1) * (x @ w)) + 0.25 * ((w - [1, 0, 0]) ** 2).sum()
        for _ in range(50):
            p = _sigmoid(x @ w)
            slope = x.T @ (weight * (labels - p)) - 0.5 * (w - [1, 0, 0])
            step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(3), slope)
            while np.abs(step).max() > 1e-6 and loss(w + step) > loss(w):  # a full step may lead too far
                step /= 2
            w = w + step
        self.scale, self.many, self.shift = w
        return self

    def _highest(self, texts) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts)
        top = np.full(len(texts), -np.inf)
        np.maximum.at(top, words.text, np.where(words.windows.any(axis=1), self.read(words), self.lowest))
        return top, np.log(np.bincount(words.text))

    def score(self, texts) -> np.ndarray:
        top, many = self._highest(texts)
        return _sigmoid(self.scale * top + self.many * many + self.shift)


def toxicity_scores(documents: DataFrame, labels: DataFrame, held_out: Column, per_class: int = PER_CLASS) -> DataFrame:
    """Every row of ``documents`` with ``score``, the chance (0 to 1) that its toxic label is 1.

    The network is fitted on at most ``per_class`` labelled documents of each
    class (labels: doc_id, toxic) and MOST_BYTES of text, drawn by hash from the rows where
    ``held_out``, a condition on labels, is false. A fifth of them turns its
    output into chances, weighted to the share of toxic rows among the labels.
    Only the text counts, all of its windows included. A null text, or one
    without words, is scored like the least toxic text of the sample. Without
    labelled rows of both classes every score is 0.5. A column named score is
    replaced.
    """
    sample = labelled_sample(documents, labels, "toxic", held_out, per_class, MOST_BYTES)
    y = sample["y"].to_numpy()
    if len(np.unique(y)) < 2:
        return documents.withColumn("score", F.lit(0.5))
    share = labels.where(~held_out & F.col("toxic").isin(0, 1)).agg(F.avg("toxic")).first()[0]
    texts = sample["text"].to_numpy(object)
    aside = np.arange(len(y)) % 5 == 0
    if len(np.unique(y[aside])) < 2 or len(np.unique(y[~aside])) < 2:
        aside[:] = True
    weight = np.where(y == 1, share / y[aside].mean(), (1 - share) / (1 - y[aside].mean()))
    fitted = ~aside if not aside.all() else aside
    network = Network().fit(texts[fitted], y[fitted]).calibrate(texts[aside], y[aside], weight[aside])

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [network.score(group) for group in text_groups(batch, BATCH_CHARS)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return in_small_batches(documents).withColumn("score", score(F.col("text").cast("string")))
