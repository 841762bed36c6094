"""Benchmark passages against a word-by-word search."""

import random
import re

import pytest

from jewelbox.llm import decontamination as dc


def brute(text, items, width):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                                 "".join(c.lower() if c.isascii() else c for c in t or ""))
    own, hit, names = words(text), set(), set()
    for item, t in items:
        w = words(t)
        size = min(width, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for j in range(len(own) - size + 1):
                if own[j:j + size] == w[i:i + size]:
                    hit.update(range(j, j + size))
                    names.add(item)
    return len(own), len(hit), sorted(names)


@pytest.mark.parametrize("part_bytes", [1 << 24, 800])
def test_passages_match_a_word_by_word_search(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(dc, "PART_BYTES", part_bytes)
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcé7") for _ in range(rng.randint(1, 4)))
    items = [(str(i), " ".join(word() for _ in range(rng.choice([1, 2, 4, 9, 10, 11, 30])))) for i in range(40)]
    items += [("same", items[5][1].upper()), ("none", None), ("blank", "?!"), (None, "a b")]
    texts = [None, "", "...", "a", "x" * 5000]
    for _ in range(120):
        parts = [word() for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(items[:41])[1].split()
            cut = rng.randint(0, max(0, len(passage) - 10))
            at = rng.randint(0, len(parts))
            parts[at:at] = passage[cut:cut + rng.randint(8, 30)]
        texts.append(rng.choice([" ", "-", ", ", "\n"]).join(parts))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in dc.contamination(docs, bench, 10).collect()}
    real = [i for i in items if i[0]]
    assert got == {i: brute(t, real, 10) for i, t in enumerate(texts)}
    assert any(hit for _, hit, _ in got.values())


def test_search_finds_every_occurrence_across_lanes(monkeypatch):
    monkeypatch.setattr(dc, "LANE", 16)
    rng = random.Random(1)
    text = " " + "".join(rng.choice("ab ") for _ in range(3000)) + " "
    patterns = sorted({text[i:i + n] for i in range(0, 2900, 97) for n in (12, 20) if text[i] == " "})
    want = sorted((i, n) for n, p in enumerate(patterns) for i in range(len(text)) if text.startswith(p, i))
    search = dc.PatternSearch([p.encode() for p in patterns])
    assert sorted(search.find(text.encode())) == want


def test_no_items_or_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in dc.contamination(docs, none).collect()] == [(1, "a b", 2, 0, [])]
    assert dc.contamination(docs.limit(0), none).collect() == []
