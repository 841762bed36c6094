"""Phrases against a plain count, and quotient filters against dictionaries."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from jewelbox.llm import collocations as mining
from jewelbox.llm import quotient_filter as qf


def plain(rows, least, covered, top):
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for k in range(1, 5):
                for at in range(len(words) - k + 1):
                    counts.setdefault(lang, Counter())[tuple(words[at:at + k])] += 1
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {}
        for p, a in found.items():
            for k in range(2, len(p)):
                for at in range(len(p) - k + 1):
                    inside[p[at:at + k]] = max(a, inside.get(p[at:at + k], 0))
        rows = []
        for p, a in found.items():
            score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if 100 * inside.get(p, 0) < covered * a:
                rows.append((" ".join(p), a, left, right, sizes[lang], score))
        rows.sort(key=lambda r: (-r[5], -r[1], r[0].encode()))
        out += [(lang, n, *r) for n, r in enumerate(rows[:top], 1)]
    return sorted(out)


def made_up_texts(seed, count):
    rng = random.Random(seed)
    pool = ["the", "The", "THE", "river", "Élan", "élan", "new", "york", "city", "hall", "x" * 300, "a.b", "\x00", "\xa0", "😀"]
    fixed = ["new york city hall", "New York", "ice cream", "a b a b a b", "river bank"]
    word = lambda: rng.choice(fixed) if rng.random() < .3 else rng.choice(pool)
    text = lambda: "".join(word() + rng.choice([" "] * 8 + ["\t", "  ", ". ", ",", "\r\n", "!?"]) for _ in range(rng.randint(0, 60)))
    return [(rng.choice(["en", "de", None]), text()) for _ in range(count)]


@pytest.mark.parametrize("small", [False, True])
def test_phrases_match_a_plain_count(spark, monkeypatch, small):
    if small:  # many shards, handed over and merged in many steps
        monkeypatch.setattr(mining, "SHARD_BYTES", 2000)
        monkeypatch.setattr(mining, "BUFFER", 300)
        monkeypatch.setattr(mining, "BLOCK_KEYS", 50)
    rows = made_up_texts(3, 400) + [("en", None), ("fr", ""), ("en", "long text, " * 3000), (None, "only")]
    docs = spark.createDataFrame([(None, *r, "x") for r in rows], "doc_id long, lang string, text string, n string").repartition(5)
    for top in (2000, 7):
        got = mining.collocations(docs, least=5, top=top).collect()
        assert sorted(map(tuple, got)) == plain(rows, 5, 80, top)


def test_a_table_without_phrases_gives_none(spark):
    assert mining.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
    assert mining.collocations(spark.createDataFrame([("en", "one word")], "lang string, text string")).collect() == []


@pytest.mark.parametrize("bits", [3, 17, 32, 50, 64])
def test_filters_keep_every_key_and_count(bits):
    rng = np.random.default_rng(bits)
    keys = rng.integers(0, 1 << min(bits, 9), (5000, 2), dtype=np.uint64) << np.uint64(max(0, bits - 9))
    left, right = qf.permute(keys[:, 0], keys[:, 1], bits)
    assert bits == 64 or max(left.max(), right.max()) < 1 << bits
    halves = [qf.counted(left[part], right[part], np.ones(2500, np.int64), bits) for part in (slice(2500), slice(2500, None))]
    block_bits = min(bits, 4)
    read = [qf.load(qf.store(part, bits, block_bits), bits, block_bits, block)
            for whole in halves for block, part in qf.blocks(whole, bits, block_bits)]
    whole = qf.merged(read, bits)
    got = zip(*(x.tolist() for x in qf.restore(whole.left, whole.right, bits)), whole.count.tolist())
    assert {(a, b): n for a, b, n in got} == Counter(map(tuple, keys.tolist()))
