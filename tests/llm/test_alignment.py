"""Token alignment against whole-text tokenization, and the laws of its fragments."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from jewelbox.llm import alignment

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
needs_files = pytest.mark.skipif(not all(map(os.path.exists, FILES)), reason="no tokenizer files")


def plain(rows):
    """Encode each text whole, with the library each file is made for, and compare all pairs of tokens."""
    from tokenizers import Tokenizer
    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    both = alignment.Tokenizers(*FILES)
    out, held = [], Counter()
    for doc, text in rows:
        groups = []
        found = both.tokens(text) if text else None
        if text:
            ids = first.encode(" " + text, add_special_tokens=False).ids
            assert found is None or found[0].ids.tolist() == ids
            assert (found is None) == (both.b.decode(both.b.encode(text)) != text or "▁" in text)
        if found:
            a, b = ([*zip(t.ids.tolist(), t.ends.tolist())] for t in found)
            last = 0
            for end in sorted({e for _, e in a} & {e for _, e in b}):
                groups.append([[i for i, e in side if last < e <= end] for side in (a, b)])
                last = end
        links = [(i, j) for a, b in groups for i in a for j in b]
        held.update({*links})
        out.append((doc, groups, links))
    best = {}
    for (i, _), n in held.items():
        best[i] = max(n, best.get(i, 0))
    rows = []
    for doc, groups, links in out:
        shown = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        rows.append((doc, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                     sum(held[k] == best[k[0]] for k in links), sum(held[k] for k in links),
                     hashlib.sha256(shown.encode()).hexdigest() if shown else ""))
    return sorted(rows, key=str)


def made_up_texts(count, seed=4):
    rng = random.Random(seed)
    pool = ["the", "unbelievable", "Straße", "naïve", "don't", "😀👍🏽", "12345", "東京都庁", "x" * 40, "...", "<|endoftext|>", "</s>",
            "<0x41>", "\x00", "\x1c", "é", "　", "==" * 20, "عربي", "­", "�", "ﬁ", " "]
    gaps = [" "] * 8 + ["  ", "\n", "\t ", " \n ", "\xa0", "", "   "]
    return ["".join(rng.choice(pool) + rng.choice(gaps) for _ in range(rng.randint(1, 40))) for _ in range(count)]


@needs_files
@pytest.mark.parametrize("size", [1 << 18, 30])
def test_alignment_matches_whole_texts(spark, monkeypatch, size):
    monkeypatch.setattr(alignment, "RANGE", size)
    monkeypatch.setattr(alignment, "LONGEST_SPAN", 25)
    monkeypatch.setattr(alignment, "SHARD_GROUPS", 500)
    rows = [*enumerate(made_up_texts(150))] + [(1, "the the"), (None, "the"), (500, None), (501, ""), (502, " "), (503, "a▁b"),
                                               (504, "no" * 300), (505, " lead and trail  ")]
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, n_a int").repartition(4)
    assert sorted(map(tuple, alignment.align(docs, *FILES).collect()), key=str) == plain(rows)


@needs_files
def test_an_empty_table_stays_empty(spark):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string"), *FILES).collect() == []


def test_fragments_join_in_any_order():
    rng = random.Random(1)
    for _ in range(200):
        size = rng.randint(1, 30)
        sides = [np.array(sorted({*rng.sample(range(1, size + 1), rng.randint(1, size)), size})) for _ in range(2)]
        tokens = [alignment.Tokens(np.arange(len(ends)) + 100 * n, ends) for n, ends in enumerate(sides)]
        borders = [0, *sorted(rng.sample(range(size), min(size, 4))), size]
        inside = lambda t, a, b: alignment.Tokens(t.ids[(t.ends > a) & (t.ends <= b)], t.ends[(t.ends > a) & (t.ends <= b)])
        parts = [alignment.fragment(*(inside(t, a, b) for t in tokens)) for a, b in zip(borders, borders[1:])]
        while len(parts) > 1:
            at = rng.randrange(len(parts) - 1)
            parts[at:at + 2] = [alignment.join(parts[at], parts[at + 1])]
        assert parts[0] == alignment.fragment(*tokens)
