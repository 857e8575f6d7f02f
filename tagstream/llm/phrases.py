"""Frequent phrases and how firmly their words belong together, by dynamic itemset counting.

The texts are dealt into shards, which are scanned in turn, over and over. Single words are
counted from the start. A longer phrase becomes active as soon as both phrases that lack its first
or last word have been seen often enough, is counted from the next shard on, and is done when it
has seen every shard once. So phrases of all lengths are counted in the same scans.

Which shorter phrases are frequent reaches the scanning tasks as a table of fixed size, looked up
by hash. Phrases that share an entry may be counted needlessly; no count depends on it.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tagstream.llm.similar import _mix
from tagstream.sources.files import materialize, new_run_dir, remove_run_dir

#: Entries of the table of frequent phrases.
ENTRIES = 1 << 24
#: Texts are counted in blocks of about so many bytes.
BLOCK = 4_000_000
#: Bytes that part words, and those that part pieces, which no phrase crosses.
SPACE, BREAK = b" \t", b".,;:!?\n\x0b\x0c\r"
COUNTS = "lang string, phrase string, entry int, ends int, n long"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_KIND = np.zeros(256, np.uint8)
_KIND[list(SPACE)], _KIND[list(BREAK)] = 1, 2


def _slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The strings between the given places of ``data``."""
    to = np.append(0, np.cumsum(end - start))
    at = np.repeat(start - to[:-1], end - start) + np.arange(to[-1])
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(to.astype(np.int32)), pa.py_buffer(data[at]))


def count_block(text: pa.Array, lang: pa.Array, since: np.ndarray, step: int, shards: int, longest: int) -> Iterator[pa.RecordBatch]:
    """Active phrases of some texts, each of which ends in a break, with their counts.

    ``since`` has the scan after which the phrases of each entry were frequent, 0 for never. The
    phrase without words stands for the number of words.
    """
    begins = np.frombuffer(text.buffers()[1], np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[begins[0] : begins[-1]]
    data = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)  # A-Z in lower case
    kind = _KIND[data]
    inside = kind == 0
    after = np.append(False, inside[:-1])
    start, end = np.flatnonzero(inside & ~after), np.flatnonzero(~inside & after)
    if not len(start):
        return
    piece = np.cumsum(kind == 2)[start]
    lang = lang.dictionary_encode()
    seeds = np.array([hash_text(name) for name in lang.dictionary.to_pylist()], np.uint64)
    speaks = lang.indices.to_numpy(zero_copy_only=False)[np.searchsorted(begins[1:] - begins[0], start, side="right")]
    # A word's hash is a sum over its bytes, so that all words are hashed at once.
    place = np.arange(len(data)) - np.repeat(np.append(0, start), np.diff(np.concatenate([[0], start, [len(data)]])))
    powers = np.full(int((end - start).max()) + 1, _BASE)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    parts = (data.astype(np.uint64) + np.uint64(1)) * powers[np.where(inside, place, 0)] * inside
    word = _mix(np.add.reduceat(parts, start))
    # The words with one space after each, so that a phrase is one slice.
    kept = inside | after
    spaced, new = np.where(inside, data, 32)[kept].astype(np.uint8), np.cumsum(kept) - 1
    first, last = new[start], new[end]

    number, names = np.bincount(speaks, minlength=len(seeds)), lang.dictionary
    none = pa.array([""] * len(seeds))
    yield _batch(names, none, np.zeros(len(seeds), int), np.full(len(seeds), shards), number)
    shorter = None
    for size in range(1, longest + 1):
        n = len(word) - size + 1
        if n < 1:
            return
        if size == 1:
            phrase = _mix(word + seeds[speaks])
            active, ends = np.arange(n if step <= shards else 0), np.full(n, shards)
        else:
            phrase = _mix(shorter[:n] + _BASE) + word[size - 1 :]
            known = since[_entry(shorter)]
            ends = np.maximum(known[:-1], known[1:]).astype(int) + shards
            active = np.flatnonzero((known[:-1] > 0) & (known[1:] > 0) & (piece[:n] == piece[size - 1 :]) & (step <= ends))
        _, at, times = np.unique(phrase[active], return_index=True, return_counts=True)
        at = active[at]
        if len(at):
            yield _batch(names.take(pa.array(speaks[at])), _slices(spaced, first[at], last[at + size - 1]), _entry(phrase[at]), ends[at], times)
        shorter = phrase


def _entry(phrase: np.ndarray) -> np.ndarray:
    return (_mix(phrase) % np.uint64(ENTRIES)).astype(np.int64)


def _batch(lang, phrase, entry, ends, n) -> pa.RecordBatch:
    columns = [lang, phrase, pa.array(entry, pa.int32()), pa.array(ends, pa.int32()), pa.array(n, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "entry", "ends", "n"])


def hash_text(text: str) -> int:
    """A 64-bit number for a text."""
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little")


def frequent_phrases(docs: DataFrame, least: int, longest: int = 4, shards: int = 2) -> DataFrame:
    """``lang``, ``phrase`` and count ``n`` of all phrases that occur ``least`` times in a language.

    See ``collocations`` for what words and phrases are. The phrase without words has the
    number of words.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "phrases")
    text = F.concat("text", F.lit("\n"))
    shard = F.pmod(F.xxhash64("text"), F.lit(shards)).alias("shard")
    docs = docs.where("text IS NOT NULL").select(F.coalesce("lang", F.lit("und")).alias("lang"), text.alias("text"), shard)
    docs.write.partitionBy("shard").parquet(f"{folder}/texts")
    since, marked, step, done = np.zeros(ENTRIES, np.uint8), 0, 0, []
    open_counts = spark.createDataFrame([], COUNTS)
    while step < shards or step - marked < shards:
        step += 1
        known = spark.sparkContext.broadcast(since)

        def count(batches: Iterator[pa.RecordBatch], step=step, known=known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = 0
                while at < len(batch):
                    ends = np.frombuffer(batch["text"].buffers()[1], np.int32)[batch["text"].offset + at :][: len(batch) - at + 1]
                    many = max(1, int(np.searchsorted(ends, ends[0] + BLOCK)))
                    part = batch.slice(at, many)
                    yield from count_block(part["text"], part["lang"], known.value, step, shards, longest)
                    at += many

        texts = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/texts")
        texts = texts.where(F.col("shard") == (step - 1) % shards).select("lang", "text")
        counts = open_counts.unionByName(texts.mapInArrow(count, COUNTS)).groupBy("lang", "phrase", "entry", "ends").agg(F.sum("n").alias("n"))
        counts.where((F.col("ends") > step) | (F.col("n") >= least)).write.parquet(f"{folder}/counts-{step}")
        counts = spark.read.schema(COUNTS).parquet(f"{folder}/counts-{step}")
        done.append(counts.where((F.col("ends") == step) & (F.col("n") >= least)))
        open_counts = counts.where(F.col("ends") > step)
        extends = (F.col("n") >= least) & (F.col("phrase") != "") & (F.size(F.split("phrase", " ")) < longest)
        # One row of 4 KB for each 32,768 entries.
        bits = counts.where(extends).groupBy(F.bitmap_bucket_number(F.col("entry") + 1).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(F.col("entry") + 1)).alias("bits")
        )
        seen = np.zeros(ENTRIES, bool)
        for part, some in bits.collect():
            seen[(part - 1) * 32_768 : part * 32_768] = np.unpackbits(np.frombuffer(some, np.uint8), bitorder="little")
        new = seen & (since == 0)
        if new.any():
            since, marked = np.where(new, step, since).astype(np.uint8), step
        known.unpersist()
    found = materialize(reduce(DataFrame.unionByName, done).select("lang", "phrase", "n"))
    remove_run_dir(spark, folder)
    return found


def _exact(column: str):
    """A whole number whose products may pass 64 bits."""
    return F.col(column).cast("decimal(20,0)")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, shards: int = 2) -> DataFrame:
    """The ``top`` phrases of each language whose words most often come together.

    A-Z count as a-z. Texts fall into pieces at punctuation and line ends, pieces into words at
    spaces and tabs. A phrase is 2 to ``longest`` words next to each other in a piece; ``a`` is how
    often it occurs in its language, repeated and overlapping places included, ``n`` the number of
    all words. Cut after one of its words, it has parts that occur ``l`` and ``r`` times, and the
    score is 2,000,000 a / (l + r), rounded down; the cut with the lowest score counts, the first of
    equal ones. A phrase is left out if a longer one around it occurs at least 0.8 times as often.
    ``rank`` goes by score, ``a`` and then the phrase.

    A null language counts as ``und``; null and empty texts have no words. Every row counts,
    repeated ones too, other columns are ignored, and an empty table gives no rows.
    """
    known = frequent_phrases(docs, least, longest, shards)
    phrases = known.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words")).where("size(words) > 1")
    part = lambda first, many: F.array_join(F.slice("words", first, many), " ")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.size("words")).alias("right"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("(2000000 * cast(a AS decimal(20,0))) div (cast(l AS decimal(20,0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "cut", "a", "l", "r")).alias("best")
    scored = cuts.groupBy("lang", "phrase").agg(lowest).select("lang", "phrase", "best.*")

    inner = phrases.where("size(words) > 2").withColumn("many", F.explode(F.expr("sequence(2, size(words) - 1)")))
    inner = inner.withColumn("first", F.explode(F.expr("sequence(1, size(words) - many + 1)")))
    around = inner.groupBy("lang", part(F.col("first"), F.col("many")).alias("phrase")).agg(F.max("a").alias("around"))
    own = scored.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * _exact("around") < 80 * _exact("a")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = own.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    totals = known.where("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
