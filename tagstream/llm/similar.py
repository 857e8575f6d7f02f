"""Join texts whose sets of word shingles are similar, and name the groups they form.

Two sets with Jaccard similarity t or more share at least k of the first
n - ceil(t n) + k shingles of each, in any order that all sets follow. The join puts rare
shingles first and chooses k for each text: a longer prefix costs more lookups, but
demands more shared shingles and so leaves fewer candidates to verify.

Candidates are not compared pair by pair over the network. Those connected through shared
shingles form families, each text travels once to its family, and all pairs are verified
there. Chance and common passages join ever more texts as their number grows, so the members of
large families are looked up again among themselves, where such shingles stand out, until these
families no longer fall apart; only then is a large one dealt in blocks. Only links that join groups come back, so output
and shuffles grow with the number of texts, not with the square of a group.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tagstream.llm.text import free_name
from tagstream.operators.components import connected_components
from tagstream.sources.files import materialize

#: Counters for the estimated frequency of shingles; the table keeps this size for any input.
COUNTERS = 1 << 18
#: Most shared shingles that are asked for.
MOST_SHARED = 3
#: The same within large families, where longer prefixes cost little.
MOST_SHARED_AGAIN = 12
#: Texts that share a shingle are paired up to this many; beyond it they go to one family.
PAIRED = 24
#: Verifying a candidate costs about as much as this many lookups.
VERIFY_COST = 8
#: Shingles of a block of texts that are compared in one task.
BLOCK = 1_600_000

#: Up to this many members (about 100 MB) are broadcast, so that texts need no shuffle to learn their family.
BROADCAST_ROWS = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Shingler:
    """Turns texts into sets of hashed word shingles, without a Python step per word."""

    def __init__(self, size: int):
        self.size, self.up, self.down = size, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def _powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", _BASE), ("down", _BACK)):
                power = np.full(2 * n, base, np.uint64)
                power[0] = 1
                setattr(self, name, np.cumprod(power, dtype=np.uint64))
        return self.up, self.down

    def __call__(self, text: str | None) -> tuple[int, np.ndarray]:
        """A key of the word sequence and the sorted set of shingles.

        A-Z count as a-z, ASCII white space parts words. Fewer words than a shingle has give
        one shingle of them all; a null text and one without words give none.
        """
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower() + b" ", np.uint8)
        inside = (data != 32) & ((data < 9) | (data > 13))
        starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
        if not len(starts):
            return 0, np.empty(0, np.int64)
        up, down = self._powers(len(data))
        words = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * inside * up[: len(data)], starts)
        words = _mix(words * down[starts])
        key = _mix(np.sum(words * up[: len(words)], keepdims=True) + np.uint64(len(words)))
        size = min(self.size, len(words))
        grams = np.zeros(len(words) - size + 1, np.uint64)
        for k in range(size):
            grams = _mix(grams + _BASE) + words[k : k + len(grams)]
        return int(key.view(np.int64)[0]), np.unique(_mix(grams).view(np.int64))


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles.view(np.uint64) >> np.uint64(64 - 18)).astype(np.int64)


def shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How many shingles of all texts fall on each of ``COUNTERS`` counters."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles, total = Shingler(size), np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(_counter(shingles(text)[1]), minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"counter": at, "n": total[at]})

    found = texts.select("text").mapInPandas(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"]] = found["n"]
    return counts


def prefixes(texts: DataFrame, size: int, percent: int, most_shared: int = MOST_SHARED) -> DataFrame:
    """The rarest shingles of each text: ``token``, text ``key``, set size ``n`` and ``level``.

    The shingles up to level k are the prefix for k shared ones.
    """
    counts = texts.sparkSession.sparkContext.broadcast(shingle_counts(texts, size))

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(size)
        for batch in batches:
            parts, seen = [], set()
            for text in batch["text"]:
                key, found = shingles(text)
                if len(found) and key not in seen:
                    seen.add(key)
                    least = -(-percent * len(found) // 100)
                    base = len(found) - least + 1
                    order = np.lexsort((found, counts.value[_counter(found)]))[: base + min(most_shared, least) - 1]
                    level = np.maximum(1, np.arange(len(order)) - base + 2)
                    parts.append((found[order], np.full(len(order), key), np.full(len(order), len(found)), level))
            if parts:
                yield pd.DataFrame(dict(zip(("token", "key", "n", "level"), map(np.concatenate, zip(*parts)))))

    return texts.select("text").mapInPandas(first, "token long, key long, n int, level int")


def families(texts: DataFrame, size: int, percent: int, most_shared: int = MOST_SHARED) -> DataFrame:
    """Texts that may be similar: ``key``, set size ``n`` and ``family``, whose members need comparing."""
    listed = prefixes(texts, size, percent, most_shared)
    # Copies of one text count here too; their own shingles go when distinct texts are counted.
    shared = listed.groupBy("token").count().where("count > 1")
    listed = materialize(listed.join(shared.select("token"), "token").distinct())
    held = listed.groupBy("token").agg(F.count(F.lit(1)).alias("held"), F.min("key").alias("first")).where("held > 1")
    listed = listed.join(held, "token")

    def cost(k):
        lookups = F.sum(F.when(F.col("level") <= k, F.col("held")).otherwise(0))
        # A text smaller than k shingles can't share k of them.
        possible = F.max("n") * percent > 100 * (k - 1)
        return F.when(possible, F.struct((lookups * (1 + VERIFY_COST / k)).alias("cost"), F.lit(k).alias("k")))

    chosen = listed.groupBy("key").agg(F.least(*[cost(k) for k in range(1, most_shared + 1)])["k"].alias("k"))
    listed = listed.join(chosen, "key").where("level <= k")

    few = listed.where(F.col("held") <= PAIRED)
    a, b = few.alias("a"), few.alias("b")
    k = F.least("a.k", "b.k")
    near = (F.col("a.n") * percent <= F.col("b.n") * 100) & (F.col("b.n") * percent <= F.col("a.n") * 100)
    both = a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.key") < F.col("b.key")) & near & (F.col("a.level") <= k) & (F.col("b.level") <= k))
    pairs = both.groupBy(F.col("a.key").alias("a"), F.col("b.key").alias("b"), k.alias("k")).count().where("count >= k")
    crowds = listed.where(F.col("held") > PAIRED).select(F.col("key").alias("a"), F.col("first").alias("b"))
    found = connected_components(pairs.select("a", "b").unionByName(crowds))
    sizes = listed.select("key", "n").distinct()
    return found.select(F.col("node").alias("key"), F.col("component").alias("family")).join(sizes, "key")


def family_loads(member: DataFrame) -> DataFrame:
    """Each ``family`` with its ``load`` of shingles and the ``blocks`` it takes."""
    return member.groupBy("family").agg(F.ceil(F.sum(F.greatest("n", F.lit(512))) / BLOCK).cast("int").alias("blocks"), F.sum("n").alias("load"))


def split_families(member: DataFrame, texts: DataFrame, firsts: DataFrame, size: int, percent: int) -> DataFrame:
    """``member`` with large families found anew among their own texts, as long as that leaves fewer texts in large ones.

    Similar texts share enough shingles in any order, so they stay together each time.
    """
    done, before = [], None
    while True:
        large = family_loads(member).where("blocks > 1").select("family")
        within = materialize(member.join(large, "family", "left_semi").join(firsts, "key").select("key", "row"))
        count = within.count()
        if not count or (before and count > 0.8 * before):
            return reduce(DataFrame.unionByName, done, member)
        done.append(member.join(large, "family", "left_anti"))
        rows = within.select("row")
        again = texts.join(F.broadcast(rows) if count <= BROADCAST_ROWS else rows, "row", "left_semi")
        member, before = materialize(families(again, size, percent, MOST_SHARED_AGAIN)), count


def linked_within(sets: list[np.ndarray], percent: int, first: int = 0) -> list[int]:
    """For each set, the first set that it is linked with over any number of similar sets.

    With ``first``, only links between the first so many sets and the rest count.
    """
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(times > 1) - 1
    rows, column = rows[times[column] > 1], common[column[times[column] > 1]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [at, at + 2048])
        held = np.zeros((len(sets), 2048), np.float32)
        held[rows[a:b], column[a:b] - at] = 1
        both[: first or None, first:] += held[: first or None] @ held[first:].T
    if first:
        both[first:, :first] = both[:first, first:].T
    sizes = np.array([len(s) for s in sets])
    similar = np.empty(both.shape, bool)
    for at in range(0, len(sets), 256):
        part = both[at : at + 256]
        similar[at : at + 256] = 100 * part >= percent * (sizes[at : at + 256, None] + sizes - part)
    root = np.full(len(sets), -1)
    for i in range(len(sets)):
        if root[i] < 0:
            edge = np.array([i])
            while len(edge):
                root[edge] = i
                edge = np.flatnonzero(similar[edge].any(axis=0) & (root < 0))
    return root.tolist()


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``row``, ``n_shingles``, ``component_id`` and ``group`` of every document.

    Documents link when the Jaccard similarity of their sets of ``size``-word shingles is
    at least ``percent`` %; ``component_id`` is the smallest ``doc_id`` reachable by links,
    the document's own included. A null or empty text links with nothing. Repeated rows
    give a row each; ``row`` is a hash of id and text that tells rows apart. ``group`` numbers the
    components by their texts, and so tells them apart even where ids are null or repeat.
    """
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")

    @F.pandas_udf("key long, n_shingles long")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(size)
        for batch in batches:
            found = [shingles(text) for text in batch]
            yield pd.DataFrame({"key": [k for k, _ in found], "n_shingles": [len(s) for _, s in found]}, dtype="int64")

    measured = materialize(texts.select("doc_id", "row", measure("text").alias("m")).select("doc_id", "row", "m.*"))
    firsts = measured.where("n_shingles > 0").groupBy("key").agg(F.min("row").alias("row"), F.min("doc_id").alias("least_id"))
    member = materialize(families(texts, size, percent))
    member = materialize(split_families(member, texts, firsts, size, percent))
    load = family_loads(member)
    bins = 1 + int((load.agg(F.sum("load")).first()[0] or 0) // BLOCK)
    # Small families share a task; a large one meets block by block, each pair of blocks in a task.
    member = member.join(load.where("blocks > 1").select("family", "blocks"), "family", "left")
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    member = materialize(member.withColumn("own", own).join(firsts, "key").select("row", "family", "blocks", "own"))
    few = member.count() <= BROADCAST_ROWS
    sent = texts.select("row", "text").join(F.broadcast(member) if few else member, "row")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: i != F.col("own"))
    meets = F.transform(others, lambda i: F.struct(F.col("family").alias("bin"), F.least("own", i).alias("i"), F.greatest("own", i).alias("j")))
    alone = F.array(F.struct(F.pmod(F.xxhash64("family"), F.lit(bins)).alias("bin"), F.lit(-1).alias("i"), F.lit(-1).alias("j")))
    sent = sent.withColumn("m", F.explode(F.when(F.col("blocks").isNull(), alone).otherwise(meets)))
    sent = sent.select("m.*", "family", "own", "text")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        shingles, links = Shingler(size), []
        # Neighbouring blocks are compared with themselves as well, others only with each other.
        apart = group["j"].iloc[0] - group["i"].iloc[0] > 1
        for _, one in group.sort_values("own", kind="stable").groupby("family", sort=False):
            found = {key: (own, found) for own, (key, found) in zip(one["own"], map(shingles, one["text"]))}
            keys, owns = list(found), [own for own, _ in found.values()]
            first = owns.count(owns[0]) if apart else 0
            if first < len(keys):
                linked = linked_within([s for _, s in found.values()], percent, first)
                links += [(keys[i], keys[r]) for i, r in enumerate(linked) if i != r]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    links = sent.groupBy("bin", "i", "j").applyInPandas(compare, "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "key")
    named = groups.join(firsts, "key").groupBy("component").agg(F.min("least_id").alias("group_id"))
    names = firsts.join(groups.join(named, "component"), "key", "left")
    names = names.select("key", F.coalesce("group_id", "least_id").alias("component_id"), F.coalesce("component", "key").alias("group"))
    own_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return measured.join(names, "key", "left").select("doc_id", "row", "n_shingles", own_id.alias("component_id"), "group")


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of similar ones, that with the smallest id.

    Documents without words are all kept, and so are different texts whose ids are null or equal.
    Of repeated rows with one id and text, one stays.
    """
    groups = materialize(similar_groups(docs, size, percent).select("doc_id", "row", "n_shingles", "group"))
    first = groups.where("n_shingles > 0").groupBy("group").agg(F.min(F.struct("doc_id", "row"))["row"].alias("first"))
    # Few rows are dropped or repeated, so these are sent to the texts, not the texts to them.
    held = groups.groupBy("row").agg(F.count(F.lit(1)).alias("times"), F.first("group").alias("group")).join(first, "group", "left")
    stays = F.col("first").isNull() | (F.col("first") == F.col("row"))
    row = free_name(docs, "_row")
    other = materialize(held.where(~stays | (F.col("times") > 1)).select(F.col("row").alias(row), stays.alias("stays")))
    sent = F.broadcast if other.count() <= BROADCAST_ROWS else lambda rows: rows
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    once = rows.join(sent(other.select(row)), row, "left_anti")
    repeated = rows.join(sent(other.where("stays").select(row)), row, "left_semi").dropDuplicates([row])
    return once.unionByName(repeated).drop(row)
