"""Language identification: filters against plain sets, and held-out accuracy."""

import numpy as np
from pyspark.sql import functions as F

from jewelbox.llm import languages
from jewelbox.llm.labelled import fold


def test_held_out_documents_get_their_language(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    held_out = fold(F.col("doc_id"), 4) == 2
    rows = languages.identify_languages(docs, held_out).where(held_out & F.col("lang").isNotNull()).select("lang", "lang_pred", "score").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_texts_have_a_defined_result(spark):
    known = [(n, t, lang, 1.0) for n, (lang, t) in enumerate([("en", "the house of the people"), ("el", "το σπίτι των ανθρώπων")] * 5)]
    odd = [(100, None, None, 0.0), (101, "", "en", 0.0), (102, "123 _ !?\n", "en", 0.0), (103, "漢字", None, 0.0), (104, "the " * 400_000, None, 0.0),
           (105, "Το ΣΠΊΤΙ", None, 0.0), (None, "people", "xx", 0.0)]
    docs = spark.createDataFrame(known + odd, "doc_id long, text string, lang string, score double")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in languages.identify_languages(docs, F.col("doc_id") >= 100).collect()}
    assert [got[n] for n in (100, 101, 102)] == [("und", 0.0)] * 3
    assert got[103] == ("el", 0.0)  # as frequent as en, and first by name
    assert [got[n][0] for n in (104, 105, None)] == ["en", "el", "en"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "the house", None), (2, "x", None)], "doc_id long, text string, lang string")
    got = languages.identify_languages(docs, F.lit(False))
    assert {(r["lang_pred"], r["score"]) for r in got.collect()} == {("und", 0.0)}
    assert languages.identify_languages(docs.limit(0), F.lit(False)).collect() == []


def test_filters_hold_their_ngrams_and_few_others(spark):
    many = [("a" if n < 12 else f"lang{n}", f"word{chr(97 + n)} {chr(97 + n) * 6}") for n in range(20)]  # nine languages: two bytes of bits
    docs = spark.createDataFrame(many, "lang string, text string")
    filters = languages.learn_filters(docs, F.lit(False))
    assert len(filters.names) == 9 and filters.names[0] == "a"
    for lang, text in many[12:]:
        own = np.concatenate([*languages.grams(text[-6:])])
        first, second = languages._rows(own, len(filters.table))
        bits = np.unpackbits(filters.table[first] & filters.table[second], axis=1, bitorder="little")
        assert bits[:, filters.names.index(lang)].all()
    assert filters.by_chance().max() < 0.02
