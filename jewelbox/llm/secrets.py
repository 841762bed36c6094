"""Credentials in texts: a wide net of candidates, and a random forest that drops the harmless ones.

Every long run of key characters is a candidate, and so is whatever is assigned
to a secret's name, follows "Bearer" or stands as the password of a URL,
however short. Some are settled by their form or by what stands before them;
the forest learns from those what secrets look like (length, character
transitions, dictionary coverage, path and neighbouring words) and judges all
candidates alike.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from jewelbox.llm.batches import in_small_batches
from jewelbox.session import materialize

PER_CLASS = 3000  # labelled findings of each class that the forest is fitted on
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
NEARBY = 48  # characters kept on each side of a candidate

# A secret's name and its assignment, as in code, JSON, settings and query strings.
SECRET_WORD = r"(?i:pass(?:word|wd|phrase)|pwd|secret(?:[_-]?(?:access[_-]?)?key)?|token|credentials?|(?:api|auth|private)[_-]?key)"
ASSIGNS = r"\\?[\"'`]?\s*[=:]++>?\s*"
SECRET_NAME = SECRET_WORD + ASSIGNS
# More words may follow the name, as in DB_PASSWORD_PROD. The value is what the quotes hold; without quotes it ends at a
# blank or before the next assignment.
ASSIGNED = re.compile(SECRET_WORD + r"(?:[_-][\w-]{0,40}+)?+" + ASSIGNS +
                      r"""(?:(?P<quote>\\?["'`])(?!(?P=quote))(?P<quoted>.+?)(?<!\\)(?P=quote)"""
                      r"""|["'`\\]*(?P<bare>(?:(?![&,;]["']?[\w.-]+["']?[=:])\S)+))""")

URL_PASSWORD = re.compile(r"://[^\s/?#:@]*+:([^\s/?#@]+)@")
BEARER = re.compile(r"\b(?i:bearer) +([\w.~+/-]{6,}=*)")

# Forms that settle a finding: an access key id, a private token, a value with digits assigned to a secret's name,
# or the password of a URL ...
SECRET_FORM = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abprs]-[0-9A-Za-z-]{10,}$"
SECRET_BEFORE = SECRET_NAME + r"\\?[\"'`]*$|\b(?i:bearer) +$"
SECRET_VALUE = r"^(?=\S*[0-9])\S{6,}$"
LOGIN_BEFORE = r"://[^\s/?#:@]*:$"
# ... against plain words (a password may be one), stand-ins for a value, UUIDs and parts of URLs made of words and
# short numbers. Other parts of URLs may be keys, as in the address of a webhook, or mere ids; the forest judges them.
STAND_IN = r"(?i)^(null|none|nil|true|false|undefined|str|string|text|\*+|x+|\.+|<[^<>]*>|%\w|\$?\{+[^{}]*\}+|\$\w+)$"
HARMLESS_FORM = r"^[A-Za-z]?[a-z]+$|^[A-Z]+$|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^[-_=/+]+$"
URL_BEFORE = r"://\S*$"
KEY_LIKE = r"[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]|[0-9]{9}"


def _spans(text: str) -> list[tuple[int, int]]:
    """Where candidates stand; one may lie within another."""
    spans, at = {m.span() for m in CANDIDATE.finditer(text)}, 0
    spans |= {m.span(1) for form in (URL_PASSWORD, BEARER) for m in form.finditer(text)}
    while m := ASSIGNED.search(text, at):
        if m["quoted"]:
            spans.add(m.span("quoted"))
            at = m.start("quoted")  # a stray quote may reach over the next assignment
        else:
            start, at = m.span("bare")
            if value := m["bare"].rstrip(".,;)]}>\"'`\\"):
                spans.add((start, start + len(value)))
    return sorted(spans)


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(doc, start, text[start:end], text[max(0, start - NEARBY):start], text[end:end + NEARBY])
                for doc, text in zip(batch["doc_id"], batch["text"]) for start, end in _spans(text)]
        yield pd.DataFrame(rows, columns=["doc_id", "start", "value", "before", "after"])


class Features:
    """Numbers that describe findings, with tables learnt from labelled ones."""

    def __init__(self, findings: pd.DataFrame):
        near: Counter = Counter()
        for before, after in zip(findings["before"], findings["after"]):
            near.update({*re.findall(r"[a-z]{3,}", f"{before} {after}".lower())})
        self.dictionary = {w for w, n in near.items() if n > 1}
        self.openings = {w[:3] for w in self.dictionary}
        pairs = np.ones((128, 128))
        for word, n in near.items():
            for a, b in zip(word, word[1:]):
                pairs[ord(a), ord(b)] += n
        self.surprise = -np.log(pairs / pairs.sum(axis=1, keepdims=True))
        lean: dict[str, list[int]] = {}
        for before, y in zip(findings["before"], findings["y"]):
            lean.setdefault(self._last_word(before), []).append(y)
        self.lean = {w: (sum(y) + 0.5) / (len(y) + 1) for w, y in lean.items() if len(y) > 2}

    @staticmethod
    def _last_word(before: str) -> str:
        return (re.findall(r"[a-z]+", before.lower()) or [""])[-1]

    def _covered(self, value: str) -> float:
        """Share of the characters inside dictionary words, longest first from the left."""
        at, inside, low = 0, 0, value.lower()
        while at < len(low):
            size = 0
            if low[at:at + 3] in self.openings:
                size = next((n for n in range(min(12, len(low) - at), 2, -1) if low[at:at + n] in self.dictionary), 0)
            inside, at = inside + size, at + max(1, size)
        return inside / len(low)

    def _key_part(self, value: str) -> str:
        """The part between slashes that looks least like words; what is shorter than a key counts less."""
        def strangeness(part: str) -> float:
            code = np.frombuffer(part.encode("ascii", "replace"), np.uint8)
            return self.surprise[code[:-1], code[1:]].sum() / max(1, len(code) - 1) * min(len(code), 16)

        return max(value.split("/"), key=strangeness) or value if "/" in value else value

    def __call__(self, findings: pd.DataFrame) -> np.ndarray:
        out = np.zeros((len(findings), 13))
        for i, (value, before, after) in enumerate(zip(findings["value"], findings["before"], findings["after"])):
            part = self._key_part(value)
            code = np.frombuffer(part.encode("ascii", "replace"), np.uint8)
            kind = np.digitize(code, [48, 58, 65, 91, 97, 123])  # digits 1, upper 3, lower 5
            steps = max(1, len(code) - 1)
            share = np.bincount(code)[np.unique(code)] / len(code)
            out[i] = (math.log(len(value)), self.surprise[code[:-1], code[1:]].sum() / steps, (kind[1:] != kind[:-1]).sum() / steps,
                      -(share * np.log2(share)).sum(), (kind == 1).mean(), (kind == 3).mean(), (kind == 5).mean(),
                      self._covered(part), value.count("/") + ("://" in before), "." in after[:1],
                      self.lean.get(self._last_word(before), 0.5), before.rstrip()[-1:] in ("=", ":", '"', "'"), after[:1] in ('"', "'"))
        return out


class Forest:
    """Binary classification trees on bootstrap samples, each split among a few random features."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 25, depth: int = 7, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.depth = depth
        self.trees = []
        for _ in range(trees):
            rows = rng.integers(0, len(y), len(y))
            # node n has children 2n + 1 and 2n + 2; rows with a feature above the cut go to the second
            feature, cut, chance = np.zeros(2 ** depth - 1, int), np.full(2 ** depth - 1, np.inf), np.zeros(2 ** (depth + 1) - 1)
            self._grow(x[rows], y[rows], 0, feature, cut, chance, rng)
            self.trees.append((feature, cut, chance))

    def _grow(self, x, y, node, feature, cut, chance, rng) -> None:
        chance[node] = y.mean() if len(y) else chance[(node - 1) // 2]
        if node >= len(feature):
            return
        best = (len(y) * chance[node] * (1 - chance[node]) - 1e-9, None, None)
        if best[0] > 0:
            for f in rng.choice(x.shape[1], math.isqrt(x.shape[1]) + 1, replace=False):
                order = np.argsort(x[:, f])
                value, left = x[order, f], np.cumsum(y[order])
                ends = np.flatnonzero(value[1:] > value[:-1])
                if len(ends):
                    n, total = ends + 1, left[-1]
                    a, b = left[ends], total - left[ends]
                    impurity = a * (1 - a / n) + b * (1 - b / (len(y) - n))
                    k = impurity.argmin()
                    if impurity[k] < best[0]:
                        best = (impurity[k], f, (value[ends[k]] + value[ends[k] + 1]) / 2)
        if best[1] is not None:
            feature[node], cut[node] = best[1:]
        above = x[:, feature[node]] > cut[node]
        self._grow(x[~above], y[~above], 2 * node + 1, feature, cut, chance, rng)
        self._grow(x[above], y[above], 2 * node + 2, feature, cut, chance, rng)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for feature, cut, chance in self.trees:
            node = np.zeros(len(x), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
            total += chance[node]
        return total / len(self.trees)


def known_findings(findings: DataFrame) -> DataFrame:
    """The findings whose form or surroundings settle them, with label y."""
    named, stand_in = F.rlike("before", F.lit(SECRET_BEFORE)), F.rlike("value", F.lit(STAND_IN))
    login = F.rlike("before", F.lit(LOGIN_BEFORE)) & F.startswith("after", F.lit("@"))
    secret = F.rlike("value", F.lit(SECRET_FORM)) | (named & F.rlike("value", F.lit(SECRET_VALUE)) | login) & ~stand_in
    words_of_url = F.rlike("before", F.lit(URL_BEFORE)) & ~F.rlike("value", F.lit(KEY_LIKE))
    harmless = F.rlike("value", F.lit(HARMLESS_FORM)) & ~named | stand_in | words_of_url & ~named
    return findings.withColumn("y", F.when(secret, 1).when(harmless, 0)).where(F.col("y").isNotNull())


def find_secrets(documents: DataFrame, labelled: DataFrame | None = None, per_class: int = PER_CLASS) -> DataFrame:
    """All candidates in the texts and whether they are secrets.

    ``documents`` needs doc_id and text. ``labelled`` holds judged findings
    (value, before, after, y); without it, the candidates of known form serve.
    The forest is fitted on at most ``per_class`` of each class, drawn by hash.
    Returns one row per candidate: doc_id, start (characters before it), value,
    score (0 to 1) and secret (score of 0.5 or more). Null and empty texts have
    none; repeated rows repeat theirs. With labels of one class only, every
    score is that class, and 0 without any.
    """
    found = materialize(
        in_small_batches(documents).where(F.col("text").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInPandas(_candidates, "doc_id long, start long, value string, before string, after string"), "candidates")
    known = (known_findings(found) if labelled is None else labelled).select("value", "before", "after", F.col("y").cast("int"))
    sample = pd.concat([known.where(F.col("y") == y).orderBy(F.xxhash64("value", "before"), "value", "before", "after")
                        .limit(per_class).toPandas() for y in (0, 1)], ignore_index=True)
    if not len(sample):
        sample = pd.DataFrame({"value": ["x" * 16], "before": "", "after": "", "y": 0})
    features = Features(sample)
    forest = Forest(features(sample), sample["y"].to_numpy(float))

    @F.pandas_udf("double")
    def score(value: pd.Series, before: pd.Series, after: pd.Series) -> pd.Series:
        return pd.Series(forest(features(pd.DataFrame({"value": value, "before": before, "after": after}))))

    return (found.withColumn("score", score("value", "before", "after"))
            .select("doc_id", "start", "value", "score", (F.col("score") >= 0.5).alias("secret")))
