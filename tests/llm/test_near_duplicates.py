"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from jewelbox.llm import near_duplicates as nd
from jewelbox.llm.shingles import shingle_sets

SCHEMA = "doc_id long, text string, n_shingles string"


def brute(rows, width, percent):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(fold))
        sets[doc] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    label = {d: d for d in sets}

    def root(d):
        while label[d] != d:
            d = label[d]
        return d

    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                label[max(x, y)] = min(x, y)
    return {d: (len(sets[d]), root(d), root(d) == d) for d in docs}


def corpus(seed, groups=25):
    """Made-up texts: families of edited copies that share one passage, and odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6)))
    passage = [word() for _ in range(40)]
    texts = ["", None, " \t\n", "One", "one", "two words", "TWO\u000bwords", " ", "İ I", "x " * 900]
    for _ in range(groups):
        base = [word() for _ in range(rng.randint(3, 120))] + passage * rng.randint(0, 1)
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("width,percent,small_blocks", [(3, 85, False), (5, 80, True)])
def test_groups_match_all_pairs(spark, monkeypatch, width, percent, small_blocks):
    if small_blocks:
        monkeypatch.setattr(nd, "BLOCK_DOCS", 3)
        monkeypatch.setattr(nd, "BLOCK_SHINGLES", 300)
    rows = corpus(width)
    docs = spark.createDataFrame([(d, t, "clash") for d, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in nd.near_duplicates(docs, width, percent).collect()}
    assert got == brute(rows, width, percent)


def test_a_large_family_of_copies_yields_few_links():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 1 << 60, 400, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(400) > 0.02], rng.integers(0, 1 << 60, 4, dtype=np.uint64)]))
            for _ in range(300)]
    assert len(nd._links(list(range(300)), sets, 85)) == 299


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (9, "a b c d"), (None, None)]
    docs = spark.createDataFrame([(d, t, "") for d, t in rows], SCHEMA)
    got = sorted(map(tuple, nd.near_duplicates(docs, 3, 85).collect()), key=str)
    assert got == sorted([(None, 2, None, True), (5, 2, 5, True), (5, 2, 5, True), (9, 2, 5, False),
                          (None, 0, None, True)], key=str)
    assert nd.near_duplicates(docs.limit(0)).collect() == []


def test_shingles_of_a_very_long_text_equal_those_of_its_parts(monkeypatch):
    text = " ".join(str(i % 977) for i in range(5000))
    whole = next(shingle_sets([text], 3))
    monkeypatch.setattr("jewelbox.llm.shingles.PIECE_WORDS", 100)
    assert np.array_equal(whole, next(shingle_sets([text], 3)))


def test_pairs_right_at_the_threshold_with_few_matches_are_found(spark):
    # 40 of 50 words in common, and by chance the signatures agree in only 26 of 48 places
    texts = [" ".join(f"w{i}" for i in range(n, n + 45)) for n in (496650, 496655)]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    assert [r.component_id for r in nd.near_duplicates(docs, 1, 80).collect()] == [0, 0]
