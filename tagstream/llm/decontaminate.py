"""Find documents that quote benchmark items, also with some words replaced.

Spaced seeds hash the words at fixed places and ignore those between, so a replaced word
often falls into a gap. Seeds of benchmark and documents are joined, and around each hit
the item is laid over the document and compared word by word.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

from tagstream.llm.text import free_name
from tagstream.sources.files import materialize

#: Word places of the seeds for items of 13 words and more. Together they hit every 13-word window with
#: up to two replaced words.
SEEDS = ((0, 1, 2, 3, 4, 5), (0, 1, 4, 6, 9, 10))
WINDOW = 13
#: Items of fewer words must be quoted without any change.
EXACT = 6
#: Up to this many benchmark seeds or hits (about 30 MB) are broadcast; more are joined by shuffling.
BROADCAST_SEEDS = 1_000_000


def short_seeds(size: int) -> list[tuple[int, ...]]:
    """Word places of the seeds for items of ``size`` words, fewer than 13.

    The item is cut into parts, two more than words may be replaced. A seed leaves out as many parts
    as that, so whichever words are replaced, one seed has none of them.
    """
    replaced = size // 5 if size >= EXACT else 0
    parts = [range(size * k // (replaced + 2), size * (k + 1) // (replaced + 2)) for k in range(replaced + 2)]
    kept = combinations(parts, 2) if replaced else [parts]
    return [tuple(place for part in some for place in part) for some in kept]


def letters_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits, so that case and punctuation play no part."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def row_key(docs: DataFrame) -> Column:
    """What tells a document's row from others, also where ids repeat or are null."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _seeds(rows: DataFrame, keep: list[str], places: tuple[int, ...], width: int) -> DataFrame:
    """Hash ``seed`` of the words at ``places``, laid from each word ``at`` of the column ``words`` on."""
    mask = lambda i: F.xxhash64(F.lit(width), F.lit(str(places)), *[F.get("words", i + p) for p in places])
    at = F.sequence(F.lit(0), F.size("words") - 1 - places[-1])
    return rows.select(*keep, F.posexplode(F.when(F.size("words") > places[-1], F.transform(at, mask))).alias("at", "seed"))


def find_quotes(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item it quotes.

    An item is quoted if some 13 neighbouring words of it (all words of a shorter item)
    stand in the document in place with at least 0.8 of them equal; of an item under six words,
    all must be equal. Columns:
    ``row`` (see ``row_key``), ``doc_id``, ``item_id``, ``start`` (the document's word
    where the item would begin) and ``n_equal`` (equal words). Repeated rows are reported
    once. Null and empty texts quote nothing, and items without words or ``item_id`` are not quoted.
    """
    items = benchmark.where("item_id IS NOT NULL").select("item_id", letters_words(F.col("text")).alias("words"))
    size = F.size("words")
    # At most 12 lengths.
    short = [r[0] for r in items.where((size > 0) & (size < WINDOW)).select(size).distinct().collect()]
    seeds = [(places, WINDOW, size >= WINDOW) for places in SEEDS]
    seeds += [(places, n, size == n) for n in sorted(short) for places in short_seeds(n)]
    item_seeds = reduce(DataFrame.unionByName, [_seeds(items.where(fit), ["item_id", "words"], *seed) for *seed, fit in seeds])
    # A seed of a short item counts only where it is laid over the item's beginning.
    item_seeds = item_seeds.where((size >= WINDOW) | (F.col("at") == 0)).select("item_id", "seed", F.col("at").alias("item_at"))
    if item_seeds.limit(BROADCAST_SEEDS + 1).count() <= BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    texts = docs.select(row_key(docs).alias("row"), letters_words(F.col("text")).alias("words"))
    found = reduce(DataFrame.unionByName, [_seeds(texts, ["row"], *seed) for *seed, _ in seeds])
    hits = materialize(found.join(item_seeds, "seed").select("row", "item_id", (F.col("at") - F.col("item_at")).alias("start")).distinct())
    # Where hits are few, they come to the documents, whose words then need no shuffle.
    hits = F.broadcast(hits) if hits.limit(BROADCAST_SEEDS + 1).count() <= BROADCAST_SEEDS else hits
    found = docs.select("doc_id", row_key(docs).alias("row"), letters_words(F.col("text")).alias("words")).join(hits, "row")
    length = items.select("item_id", F.col("words").alias("item"))
    # Only the stretch of a document under the longest item travels on, not its whole text.
    longest = items.agg(F.max(F.size("words"))).first()[0] or 0
    under = F.transform(F.sequence(F.lit(0), F.lit(max(0, longest - 1))), lambda i: F.get("words", F.col("start") + i))
    laid = found.select("row", "doc_id", "item_id", "start", under.alias("under")).join(length, "item_id")
    equal = F.transform("item", lambda w, i: F.coalesce(w == F.get("under", i), F.lit(False)).cast("int"))
    laid = laid.withColumn("equal", equal)
    width = F.least(F.lit(WINDOW), F.size("item"))
    needed = F.when(width < EXACT, width).otherwise(F.lit(0.8) * width)
    total = lambda part: F.aggregate(part, F.lit(0), lambda s, e: s + e)
    near = F.exists(F.sequence(F.lit(1), F.size("item") - width + 1), lambda i: total(F.slice("equal", i, width)) >= needed)
    quotes = laid.where(near).withColumn("n_equal", total(F.col("equal")))
    best = quotes.groupBy("row", "doc_id", "item_id").agg(F.max(F.struct("n_equal", (-F.col("start")).alias("back"))).alias("best"))
    return best.select("row", "doc_id", "item_id", (-F.col("best.back")).alias("start"), F.col("best.n_equal").alias("n_equal"))


def remove_quoting(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that quote a benchmark item; all other rows and columns stay."""
    row = free_name(docs, "_row")
    quoting = find_quotes(docs, benchmark).select(F.col("row").alias(row)).distinct()
    return docs.withColumn(row, row_key(docs)).join(quoting, row, "left_anti").drop(row)
