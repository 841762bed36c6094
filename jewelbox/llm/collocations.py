"""Phrase mining: word sequences that occur together more often than apart.

Every text is read once, into shards that refer to their words by position.
Frequent words get compact ids, and each task counts sequences of them in
counting quotient filters, which are sorted, cut into blocks and merged across
tasks. Sequences of three and four words are counted only where the shorter
ones inside them are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from jewelbox.llm import quotient_filter as qf
from jewelbox.llm.batches import in_small_batches
from jewelbox.llm.key_filter import bit_table, in_table
from jewelbox.llm.shards import shard_numbers, with_entries
from jewelbox.session import materialize

U = np.uint64
BREAK = b"."  # stands for every character that ends a piece; no word holds it
PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 9)
SHARD_BYTES = 1 << 22  # text per shard; a longer text is a shard of its own
BUFFER = 1 << 21  # sequences a task holds before it hands them over
BLOCK_KEYS = 1 << 20  # words of text per block of the merged filters
NUMBERED_APART = 256  # groups of words that are numbered side by side
RANKED_APART = 256  # parts of a language that are ranked side by side, before the best of each
SHARD = "shard long, lang string, n long, words array<string>, counts array<long>, codes binary"


def _shard(number: int, lang: str, texts: list[bytes]) -> dict:
    joined = (b" " + BREAK + b" ").join(texts).translate(PIECES).replace(BREAK, b" " + BREAK + b" ")
    words = pa.array(joined.split(b" "), pa.binary())
    coded = words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int32)
    names = coded.dictionary.to_pylist()
    counts = np.bincount(codes, minlength=len(names))
    if BREAK in names:
        counts[names.index(BREAK)] = 0
    return {"shard": number, "lang": lang, "n": int(counts.sum()), "words": [w.decode("utf-8", "replace") for w in names],
            "counts": counts.tolist(), "codes": codes.tobytes()}


def _shards(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    numbers = shard_numbers()
    waiting: dict[str, list[bytes]] = {}
    size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, texts in waiting.items():
            yield pa.RecordBatch.from_pylist([_shard(next(numbers), lang, texts)], schema)
        waiting.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            waiting.setdefault(lang, []).append(text)
            size += len(text)
            if size > SHARD_BYTES:
                yield from flush()
                size = 0
    yield from flush()


def _with_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn a shard's codes into the ids of its frequent words, 0 for all else."""
    for batch in batches:
        for codes, found in zip(batch["codes"], batch["found"]):
            codes = np.frombuffer(codes.as_buffer(), np.int32)
            ids = np.zeros(codes.max(initial=0) + 1, np.uint32)
            if found.is_valid:
                ids[found.values.field("at").to_numpy()] = found.values.field("id").to_numpy()
            yield pa.RecordBatch.from_pydict({"ids": pa.array([ids[codes].tobytes()], pa.binary())})


def _halves(words: list[np.ndarray], word_bits: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Pack the words of each sequence into two halves of equal width."""
    cut = len(words) // 2
    packed = []
    for part in (words[:cut], words[cut:]):
        half = part[0].astype(U)
        for w in part[1:]:
            half = half << U(word_bits) | w.astype(U)
        packed.append(half)
    return *packed, word_bits * (len(words) - cut)


def _hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    h = left * U(0x9E3779B97F4A7C15) ^ (right + U(1)) * U(0xC2B2AE3D27D4EB4F)
    h ^= h >> U(29)
    h *= U(0xBF58476D1CE4E5B9)
    return (h ^ h >> U(32)).view(np.int64)


def _count(batches: Iterator[pa.RecordBatch], width: int, word_bits: int, block_bits: int,
           shorter: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Count sequences of ``width`` words whose shorter parts may all be frequent."""
    held: list[qf.Counts] = []
    size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for block, part in qf.blocks(held[0], bits, block_bits):
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()),
                                              "counts": pa.array([qf.store(part, bits, block_bits)], pa.binary())})

    bits = word_bits * (width - width // 2)
    for batch in batches:
        for shard in batch["ids"]:
            ids = np.frombuffer(shard.as_buffer(), np.uint32)
            if len(ids) < width:
                continue
            runs = np.lib.stride_tricks.sliding_window_view(ids != 0, width).all(axis=1)
            if shorter is not None:
                part = [ids[n:len(ids) - width + 2 + n] for n in range(width - 1)]
                frequent = in_table(shorter, _hash(*_halves(part, word_bits)[:2]))
                runs &= frequent[:-1] & frequent[1:]
            at = np.flatnonzero(runs)
            for some in np.array_split(at, len(at) // BUFFER + 1):
                halves = qf.permute(*_halves([ids[some + n] for n in range(width)], word_bits)[:2], bits)
                new = qf.counted(*halves, np.ones(len(some), np.int64), bits)
                held.append(new)
                size += len(new.left)
                if size > BUFFER:
                    held = [qf.merged(held, bits)]
                    size = len(held[0].left)
                    if size > BUFFER // 2:
                        yield from flush()
                        held, size = [], 0
    if held:
        held = [qf.merged(held, bits)]
        yield from flush()


def _merge(batches: Iterator[pa.RecordBatch], width: int, word_bits: int, block_bits: int,
           least: int) -> Iterator[pa.RecordBatch]:
    """Merge the filters of all tasks, sorted by block, and give the frequent sequences."""
    bits = word_bits * (width - width // 2)

    def done(filters: list[qf.Counts]) -> pa.RecordBatch:
        whole = qf.merged(filters, bits)
        kept = whole.count >= least
        left, right = qf.restore(whole.left[kept], whole.right[kept], bits)
        mask = U((1 << word_bits) - 1)
        words = []
        for half, n in ((left, width // 2), (right, width - width // 2)):
            words += [half >> U(word_bits * k) & mask for k in reversed(range(n))]
        flat = np.stack(words, axis=1).astype(np.int64).ravel()
        return pa.RecordBatch.from_pydict({
            "phrase": pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, width, np.int32), flat),
            "f": whole.count[kept], "hash": _hash(left, right)})

    current, filters, size = None, [], 0
    for batch in batches:
        for block, stored in zip(batch["block"].to_pylist(), batch["counts"]):
            if block != current and filters:
                yield done(filters)
                filters, size = [], 0
            current = block
            filters.append(qf.load(stored.as_buffer(), bits, block_bits, block))
            size += len(filters[-1].left)
            if size > 2 * len(filters[0].left) + BUFFER:
                filters = [qf.merged(filters, bits)]
                size = len(filters[0].left)
    if filters:
        yield done(filters)


def _frequent_phrases(ids: DataFrame, words: int, word_bits: int, longest: int, least: int) -> DataFrame:
    """Sequences of 2 to ``longest`` word ids that occur ``least`` times: phrase, f."""
    spark = ids.sparkSession
    block_bits = min(word_bits, max(4, (words // BLOCK_KEYS).bit_length()))
    found, shorter = [], None
    for width in range(2, longest + 1):
        table = spark.sparkContext.broadcast(shorter)
        count = lambda b, w=width, t=table: _count(b, w, word_bits, block_bits, t.value)
        merge = lambda b, w=width: _merge(b, w, word_bits, block_bits, least)
        found.append(materialize(
            ids.mapInArrow(count, "block int, counts binary").repartition("block").sortWithinPartitions("block")
            .mapInArrow(merge, "phrase array<long>, f long, hash long"), f"phrases-of-{width}"))
        shorter = bit_table(found[-1], "hash")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.select("phrase", "f")


def collocations(documents: DataFrame, least: int = 30, longest: int = 4, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, pieces into
    words at spaces and tabs, with A-Z lower-cased. A phrase has 2 to
    ``longest`` words (4 at most) of one piece and occurs ``least`` times. Cut
    in two, it scores 2,000,000 times its count, divided by the sum of the
    counts of both parts; its lowest-scoring cut decides, the earliest of
    equal ones. A phrase goes if a longer one around it occurs at least
    ``covered`` percent as often.

    Returns lang, rank, phrase, a (its count), l and r (those of its parts), n
    (all words of the language) and score, best first, ties by a and then by
    the phrase's bytes. Null languages count as ``und``, null texts as empty;
    every row is a text of its own, whatever its doc_id. A table without
    frequent phrases gives no row.
    """
    if not 2 <= longest <= 4:
        raise ValueError("phrases have 2 to 4 words at most")
    spark = documents.sparkSession
    texts = in_small_batches(documents).select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                                               F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    fields = pa.schema([("shard", pa.int64()), ("lang", pa.string()), ("n", pa.int64()), ("words", pa.list_(pa.string())),
                        ("counts", pa.list_(pa.int64())), ("codes", pa.binary())])
    shards = materialize(texts.mapInArrow(lambda b: _shards(b, fields), SHARD), "phrase-shards")
    sizes = shards.groupBy("lang").agg(F.sum("n").alias("n"))

    frequent = (shards.select("lang", F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("counts").alias("f"))))
                .groupBy("lang", "word").agg(F.sum("f").alias("f")).where(F.col("f") >= least))
    group = F.pmod(F.xxhash64("lang", "word"), F.lit(NUMBERED_APART))
    place = F.row_number().over(Window.partitionBy("group").orderBy("lang", "word"))
    words = materialize(frequent.withColumn("group", group)
                        .withColumn("id", (place - 1) * NUMBERED_APART + F.col("group") + 1).drop("group"), "phrase-words")
    most, total = words.agg(F.coalesce(F.max("id"), F.lit(1)), F.coalesce(F.sum("f"), F.lit(0))).first()
    word_bits = int(most).bit_length()
    if word_bits > 32:
        raise ValueError("over four billion frequent words; raise `least`")

    ids = materialize(with_entries(shards.select("shard", "lang", "words", "codes"), "words", words, ["lang", "word"], ["id"])
                      .select("codes", "found").mapInArrow(_with_ids, "ids binary"), "phrase-texts")
    phrases = _frequent_phrases(ids, total, word_bits, longest, least)
    return _ranked(phrases, words, sizes, covered, top)


def _ranked(phrases: DataFrame, words: DataFrame, sizes: DataFrame, covered: int, top: int) -> DataFrame:
    known = phrases.unionByName(words.select(F.array("id").alias("phrase"), "f"))
    counts_of = lambda name, count: known.select(F.col("phrase").alias(name), F.col("f").alias(count))
    wide = lambda c: F.col(c).cast("decimal(19,0)")

    cuts = (phrases.select("phrase", F.col("f").alias("a"), F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("k"))
            .withColumn("first", F.expr("slice(phrase, 1, k)")).withColumn("rest", F.expr("slice(phrase, k + 1, size(phrase))"))
            .join(counts_of("first", "l"), "first").join(counts_of("rest", "r"), "rest")
            .withColumn("both", wide("l") + wide("r")).withColumn("twice", wide("a") * F.lit(2_000_000).cast("decimal(7,0)"))
            .withColumn("score", F.expr("twice div both")))
    scored = cuts.groupBy("phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("s")).select("phrase", "s.*")

    inner = F.expr("""flatten(transform(sequence(2, size(phrase) - 1), w ->
                      transform(sequence(1, size(phrase) - w + 1), at -> slice(phrase, at, w))))""")
    around = (phrases.where(F.size("phrase") > 2).select("f", F.explode(inner).alias("phrase"))
              .groupBy("phrase").agg(F.max("f").alias("around")))
    hundredfold = lambda c, by: F.coalesce(wide(c), F.lit(0)) * F.lit(by).cast("decimal(3,0)")
    alone = (scored.join(around, "phrase", "left")
             .where(F.col("around").isNull() | (hundredfold("around", 100) < hundredfold("a", covered))))

    # the best by count alone, ties included, before any phrase is spelt out
    langs = words.select(F.col("id").alias("head"), "lang")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_APART))).orderBy(F.desc("score"), F.desc("a"))
    leading = materialize(alone.withColumn("head", F.col("phrase")[0]).join(langs, "head")
                          .withColumn("place", F.rank().over(part)).where(F.col("place") <= top)
                          .withColumn("place", F.rank().over(best)).where(F.col("place") <= top)
                          .select("lang", "phrase", "a", "l", "r", "score"), "phrases-leading")
    spelt = (leading.select("phrase", F.posexplode("phrase").alias("at", "id")).join(words.select("id", "word"), "id")
             .groupBy("phrase").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
             .select(F.col("phrase").alias("ids"), F.array_join("words.word", " ").alias("phrase")))
    rank = F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (leading.withColumnRenamed("phrase", "ids").join(spelt, "ids").withColumn("rank", rank.cast("long"))
            .where(F.col("rank") <= top).join(sizes, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score")))
