"""Alignment of two tokenizers over the same texts.

Both token sequences are cut where tokens of both end at the same byte. A
text's groups are an associative fold over byte ranges: each range gives a
fragment with an open prefix, closed groups and an open suffix, and joining two
fragments closes the group between them. Ranges of a very long text are
tokenized by different tasks and joined as a tree.

Texts are tokenized from one space between two words to the next. That changes
no token: neither tokenizer has a token with a space after another character.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from jewelbox.llm.batches import in_small_batches
from jewelbox.llm.shards import shard_numbers, with_entries
from jewelbox.session import materialize

RANGE = 1 << 18  # characters of a long text that one task tokenizes at a time
LONGEST_SPAN = 1 << 12  # a span without a space inside two ranges is tokenized by both, if no longer than this
FAN_IN = 8  # fragments joined at a time
KNOWN_SPANS = 200_000  # spans a worker remembers
SHARD_GROUPS = 1 << 19  # groups per shard
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # what byte-level BPE files split texts at
GAP = re.compile(r"(?<=\S) (?=\S)")
FRAGMENT = "number long, part long, doc_id long, valid boolean, cut boolean, head string, closed string, tail string"
SHARD = ("shard long, pairs array<long>, held array<long>, texts binary, spans binary, pair_of binary, times binary, "
         "pairs_of binary, doc_id array<long>, sums array<array<long>>, sha array<string>")


class Tokens(NamedTuple):
    """Ids of a byte range's tokens, with the byte at which each ends."""

    ids: np.ndarray
    ends: np.ndarray


class Fragment(NamedTuple):
    """A byte range's tokens of both tokenizers, as ids.

    Without a common end (``cut`` is False) they are all in ``head``. Otherwise
    ``head`` reaches to the first one and ``tail`` starts behind the last.
    Groups are text: ``1,2|3`` holds tokens 1 and 2 of the first, 3 of the second.
    """

    cut: bool
    head: str
    closed: str
    tail: str


def _glue(left: str, right: str) -> str:
    """Join two open groups side by side."""
    sides = zip((left or "|").split("|"), (right or "|").split("|"))
    return "|".join(",".join(filter(None, side)) for side in sides)


def join(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges; associative."""
    if not left.cut:
        return right._replace(head=_glue(left.head, right.head))
    if not right.cut:
        return left._replace(tail=_glue(left.tail, right.head))
    closed = ";".join(filter(None, [left.closed, _glue(left.tail, right.head), right.closed]))
    return Fragment(True, left.head, closed, right.tail)


def _groups(a: Tokens, b: Tokens) -> tuple[np.ndarray, list[str]]:
    """The common ends of a byte range, and its groups: one up to each end and one, maybe empty, behind the last."""
    ends = np.intersect1d(a.ends, b.ends)
    names, cuts = [], []
    for ids, own in (a, b):
        stops = np.searchsorted(own, ends, side="right").tolist()
        names.append([*map(str, ids.tolist())])
        cuts.append(zip([0, *stops], [*stops, len(ids)]))
    return ends, [f"{names[0][i]}|{names[1][m]}" if j - i == n - m == 1 else f"{','.join(names[0][i:j])}|{','.join(names[1][m:n])}"
                  for (i, j), (m, n) in zip(*cuts)]


def fragment(a: Tokens, b: Tokens) -> Fragment:
    """The fragment of one byte range."""
    ends, groups = _groups(a, b)
    if not len(ends):
        return Fragment(False, groups[0], "", "")
    return Fragment(True, groups[0], ";".join(groups[1:-1]), groups[-1])


class Tokenizers:
    """A byte-level BPE file and a piece model with byte fallback, and the bytes of their tokens."""

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece
        import tiktoken

        with open(byte_level, encoding="utf-8") as file:
            model = json.load(file)["model"]
        # byte-level files write printable Latin-1 bytes as themselves and the others as the characters from U+0100 on
        plain = [b for b in range(256) if chr(b).isprintable() and b != 32]
        shown = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*plain}))}
        ranks = {bytes(map(shown.get, token)): i for token, i in model["vocab"].items() if {*token} <= {*shown}}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("merges are not in the order of their tokens' ids")
        ranks = {token: i for token, i in ranks.items() if i <= merged[-1]}
        self.a = tiktoken.Encoding(os.path.basename(byte_level), pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = {i: token for token, i in ranks.items()}
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        piece = self.b.id_to_piece
        self.b_bytes = [bytes([int(piece(i)[3:5], 16)]) if self.b.is_byte(i) else piece(i).replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size())]
        if any(re.search(r"\S ", t.decode("utf-8", "replace")) for t in (*self.a_bytes.values(), *self.b_bytes)):
            raise ValueError("a token has a space after a character that is no white space")
        self.a_sizes, self.b_sizes = (np.array([len(own[i]) for i in range(len(own))]) for own in (self.a_bytes, self.b_bytes))
        self.known: dict[str, str | None] = {}

    def tokens(self, text: str) -> tuple[Tokens, Tokens] | None:
        """Tokens of a space and the text; None where they don't spell it."""
        ids = self.a.encode_ordinary(" " + text), self.b.encode(text, num_threads=1)
        whole = (" " + text).encode("utf-8", "replace")
        if any(b"".join([own[i] for i in some]) != whole for own, some in zip((self.a_bytes, self.b_bytes), ids)):
            return None
        return tuple(Tokens(some := np.array(part, np.int64), np.cumsum(sizes[some])) for part, sizes in zip(ids, (self.a_sizes, self.b_sizes)))

    def _learn(self, spans: list[str]) -> None:
        """Remember the groups of spans, which are tokenized together."""
        found = self.tokens(" ".join(spans))
        if not found and len(spans) > 1:
            half = len(spans) // 2
            self._learn(spans[:half])
            self._learn(spans[half:])
        elif not found:
            self.known[spans[0]] = None
        else:
            ends, groups = _groups(*found)
            stops = np.searchsorted(ends, np.cumsum([len(s.encode()) + 1 for s in spans]), side="right").tolist()
            self.known.update((s, ";".join(groups[i:j])) for s, i, j in zip(spans, [0, *stops], stops))

    def groups(self, texts: list[str | None]) -> Iterator[str | None]:
        """The groups of each text, from those of its spans; None without tokens."""
        if len(self.known) > KNOWN_SPANS:
            self.known.clear()
        split = [GAP.split(t) if t else [] for t in texts]
        new = [*set().union(*split).difference(self.known)]
        inner = [s for s in new if not (s[0].isspace() or s[-1].isspace())]
        if inner:
            self._learn(inner)
        for span in new:
            if span not in self.known:
                self._learn([span])
        for spans in split:
            groups = [*map(self.known.get, spans)]
            yield ";".join(groups) if groups and None not in groups else None


@lru_cache(1)
def _tokenizers(byte_level: str, pieces: str) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


def _group_texts(batches: Iterator[pa.RecordBatch], files: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """Groups of texts short enough for one task."""
    both = _tokenizers(*files)
    for batch in batches:
        for at in range(0, len(batch), 50):
            some = batch.slice(at, 50)
            yield pa.RecordBatch.from_pydict({"doc_id": some["doc_id"],
                                              "groups": pa.array(both.groups(some["text"].to_pylist()), pa.string())})


def ranges(text: str, size: int, longest_span: int) -> Iterator[tuple[str, int, int]]:
    """Cut a space and a text into ranges of about ``size`` characters.

    Each is given as the spans it touches, without their first space, and the
    bytes of those, that space included, at which it starts and ends. A border
    inside a span of over ``longest_span`` characters moves to the span's end.
    """
    text = " " + text
    begin = start = 0  # of the spans touched, and of the range
    while start < len(text):
        stop = min(len(text), start + size)
        gap = GAP.search(text, stop)
        end = gap.start() if gap else len(text)
        before = text.rfind(" ", begin, stop)
        while before > begin and not GAP.match(text, before):
            before = text.rfind(" ", begin, before)
        before = max(before, begin)
        if end - before > longest_span:
            stop = before = end
        skipped = len(text[begin:start].encode("utf-8", "replace"))
        yield text[begin + 1:end], skipped, skipped + len(text[start:stop].encode("utf-8", "replace"))
        begin, start = before, stop


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = shard_numbers()
    for batch in batches:
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            number = next(numbers)
            for part, (spans, start, stop) in enumerate(ranges(text, RANGE, LONGEST_SPAN)):
                yield pa.RecordBatch.from_pydict({
                    "number": [number], "part": [part], "doc_id": pa.array([doc], pa.int64()), "spans": [spans],
                    "start": [start], "stop": [stop]})


def _range_fragments(batches: Iterator[pa.RecordBatch], files: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    both = _tokenizers(*files)
    for batch in batches:
        for row in batch.to_pylist():
            found = both.tokens(row["spans"])
            part = Fragment(False, "", "", "")
            if found:
                inside = [(t.ends > row["start"]) & (t.ends <= row["stop"]) for t in found]
                part = fragment(*(Tokens(t.ids[i], t.ends[i]) for t, i in zip(found, inside)))
            yield _fragment_row(row["number"], row["part"], row["doc_id"], found is not None, part)


def _fragment_row(number, part, doc, valid, whole: Fragment) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "number": [number], "part": [part], "doc_id": pa.array([doc], pa.int64()), "valid": [valid],
        **{name: [value] for name, value in whole._asdict().items()}})


def _join_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join up to FAN_IN fragments of a text, which follow one another."""
    key, valid, whole = None, True, None
    for batch in batches:
        for row in batch.to_pylist():
            own = row["number"], row["part"] // FAN_IN, row["doc_id"]
            part = Fragment(*(row[f] for f in Fragment._fields))
            if own != key:
                if key:
                    yield _fragment_row(*key, valid, whole)
                key, valid, whole = own, row["valid"], part
            else:
                valid, whole = valid and row["valid"], join(whole, part)
    if key:
        yield _fragment_row(*key, valid, whole)


def _long_groups(texts: DataFrame, files: tuple[str, str]) -> DataFrame:
    """Groups of texts that several tasks share."""
    parts = materialize(texts.mapInArrow(_cut_texts, "number long, part long, doc_id long, spans string, start long, stop long"),
                        "token-ranges")
    most = parts.agg(F.max("part")).first()[0]
    whole = parts.repartition("number", "part").mapInArrow(lambda b: _range_fragments(b, files), FRAGMENT)
    while most:
        whole = (whole.withColumn("node", F.expr(f"part div {FAN_IN}")).repartition("number", "node")
                 .sortWithinPartitions("number", "part").drop("node").mapInArrow(_join_fragments, FRAGMENT))
        most //= FAN_IN
    groups = F.when(F.col("valid"), F.array_join(F.filter(F.array("head", "closed"), lambda g: g != ""), ";"))
    return whole.select("doc_id", groups.alias("groups"))


class Codes(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key) -> int:
        self[key] = code = len(self)
        return code


def _code_type(codes: int) -> np.dtype:
    return np.min_scalar_type(max(0, codes - 1))


def _links(group: str) -> tuple[int, int, dict[int, int]]:
    """Tokens of both sides, and how often each pair of ids is linked."""
    a, b = ([*map(int, side.split(","))] for side in group.split("|"))
    if len(a) == len(b) == 1:
        return 1, 1, {a[0] << 32 | b[0]: 1}
    right = Counter(b).items()
    return len(a), len(b), {i << 32 | j: n * m for i, n in Counter(a).items() for j, m in right}


def _link_shards(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Shards of texts whose groups, and whose groups' pairs, stand once each."""
    numbers = shard_numbers()
    groups = Codes()
    docs, texts = [], []

    def flush() -> pa.RecordBatch:
        links = [_links(g) for g in groups]
        pairs = Codes()
        pair_of = np.array([pairs[p] for _, _, own in links for p in own], np.int32)
        times = np.array([n for _, _, own in links for n in own.values()], np.int64)
        pairs_of = np.array([len(own) for _, _, own in links], np.int64)
        first = np.cumsum(pairs_of) - pairs_of
        a, b = (np.array([link[side] for link in links], np.int64) for side in (0, 1))
        n_links = a * b
        held = np.zeros(len(pairs), np.int64)
        sums = []
        for _, spans in texts:
            sums.append([int(a[spans].sum()), int(b[spans].sum()), len(spans), int(n_links[spans].sum())])
            own = np.flatnonzero(np.bincount(spans))  # distinct groups
            sizes = pairs_of[own]
            at = np.repeat(first[own] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            held[np.unique(pair_of[at])] += 1  # once a text
        row = {"shard": next(numbers), "pairs": [*pairs], "held": held.tolist(),
               "texts": np.array([len(s) for _, s in texts], np.int64).tobytes(),
               "spans": b"".join(s.astype(_code_type(len(groups))).tobytes() for _, s in texts), "pair_of": pair_of.tobytes(), "times": times.tobytes(),
               "pairs_of": pairs_of.tobytes(), "doc_id": [*docs], "sums": sums, "sha": [sha for sha, _ in texts]}
        return pa.RecordBatch.from_pylist([row], schema)

    size = 0
    for batch in batches:
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["groups"].to_pylist()):
            own = text.split(";") if text else []
            docs.append(doc)
            texts.append((hashlib.sha256(text.encode()).hexdigest() if text else "",
                          np.fromiter(map(groups.__getitem__, own), np.int32, len(own))))
            size += len(own) + 1
            if size > SHARD_GROUPS:
                yield flush()
                groups.clear(), docs.clear(), texts.clear()
                size = 0
    if docs:
        yield flush()


def _text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text the sums over its links, from what is known of each pair."""
    for batch in batches:
        for row in range(len(batch)):
            read = lambda name, kind: np.frombuffer(batch[name][row].as_buffer(), kind)
            texts, pairs_of = read("texts", np.int64), read("pairs_of", np.int64)
            spans = read("spans", _code_type(len(pairs_of)))
            pair_of, times = read("pair_of", np.int32), read("times", np.int64)
            sums = np.array(batch["sums"][row].as_py(), np.int64)
            for name in ("count", "best"):
                per_text = np.zeros(len(texts), np.int64)
                if len(spans):
                    found = batch["found"][row].values
                    value = np.zeros(len(found), np.int64)
                    value[found.field("at").to_numpy()] = found.field(name).to_numpy()
                    per_group = np.add.reduceat(value[pair_of] * times, np.cumsum(pairs_of) - pairs_of)
                    running = np.concatenate(([0], np.cumsum(per_group[spans])))
                    ends = np.cumsum(texts)
                    per_text = running[ends] - running[ends - texts]
                sums = np.column_stack([sums, per_text])
            names = ["n_a", "n_b", "n_groups", "n_links", "count_sum", "n_best"]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"][row].values, **dict(zip(names, sums.T.copy())),
                                              "groups_sha256": batch["sha"][row].values})


def align(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of two tokenizers correspond, over all texts.

    ``byte_level`` is the file of a byte-level BPE (A), ``pieces`` of a piece
    model that puts a space before the text (B); every executor can read both.
    A space and the text are encoded by both, special tokens as plain text.
    Where tokens of both end at one byte a group ends, and all tokens of A in a
    group are linked with all of B. A pair's count is the number of texts that
    link it.

    Returns per row of ``documents``, whatever its doc_id: doc_id, n_a, n_b,
    n_groups, n_links, n_best (links whose pair has the highest count among
    those of its A id), count_sum (over all links) and groups_sha256 (of
    ``a,a|b;a|b,b``, ids in order). Texts that are null, empty, or not spelt
    exactly by the tokens of both, have no tokens: zeros and ''.
    """
    files = byte_level, pieces
    texts = in_small_batches(documents).select(F.col("doc_id").cast("long").alias("doc_id"),
                                               F.col("text").cast("string").alias("text"))
    long = F.coalesce(F.length("text") > 2 * RANGE, F.lit(False))
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()),
             "array<array<long>>": pa.list_(pa.list_(pa.int64()))}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in SHARD.split(", "))])
    shards = texts.where(~long).mapInArrow(lambda b: _link_shards(_group_texts(b, files), fields), SHARD)
    if not texts.where(long).isEmpty():
        shards = shards.unionByName(_long_groups(texts.where(long), files).mapInArrow(lambda b: _link_shards(b, fields), SHARD))
    shards = materialize(shards, "token-links")

    counts = materialize(shards.select(F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("held").alias("held"))))
                         .groupBy("pair").agg(F.sum("held").alias("count")), "token-pairs")
    a_id = F.shiftright("pair", 32)
    highest = counts.groupBy(a_id.alias("a")).agg(F.max("count").alias("highest"))
    known = counts.join(highest, a_id == F.col("a")).withColumn("best", (F.col("count") == F.col("highest")).cast("long"))
    return (with_entries(shards.drop("held"), "pairs", known, ["pair"], ["count", "best"])
            .mapInArrow(_text_rows, "doc_id long, n_a long, n_b long, n_groups long, n_links long, count_sum long, "
                                    "n_best long, groups_sha256 string")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
