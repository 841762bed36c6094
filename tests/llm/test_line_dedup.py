"""Removal of repeated lines against a plain two-pass version."""

import random

import pytest

from jewelbox.llm import line_dedup


def brute(rows, shortest=10):
    def key(line):
        k = line.strip(" \t\n\x0b\x0c\r")
        return "".join(c.lower() if c.isascii() else c for c in k) if len(k) >= shortest else None

    first, seen = {}, {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and key(line) is not None:
                seen.setdefault(key(line), set()).add(doc)
    first = {k: min(d) for k, d in seen.items() if len(d) > 1}
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or first.get(key(x), doc) == doc]
        out.append((doc, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("max_bits", [1 << 29, 1 << 16])
def test_lines_match_a_plain_version(spark, monkeypatch, max_bits):
    monkeypatch.setattr(line_dedup, "MAX_BITS", max_bits)
    monkeypatch.setattr(line_dedup, "BLOCK", 512)
    rng = random.Random(5)
    pool = ["A line of ten é", "short", "  a LINE of ten é\t", "ÄÖÜ ÄÖÜ ÄÖÜ", "äöü äöü äöü", "", " " * 30, "ninechars",
            "\x0bexactly10c\r", "exactly10C"] + [f"common line number {i}" for i in range(30)]
    texts = ["\n".join(rng.choice(pool) if rng.random() < .4 else f"only here {rng.random()}"
                       for _ in range(rng.randint(1, 12))) for _ in range(300)]
    rows = list(enumerate(texts)) + [(1000, None), (1001, ""), (None, pool[0]), (7, texts[7]), (2000, "\n".join(pool * 200))]
    docs = spark.createDataFrame([(d, t, 5) for d, t in rows], "doc_id long, text string, n_lines int").repartition(5)
    got = line_dedup.drop_repeated_lines(docs).select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, got), key=str) == brute(rows)


def test_an_empty_table_stays_empty(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
