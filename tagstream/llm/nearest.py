"""Nearest vectors by inner product, found by multiprobe hashing with random projections.

Vectors are put on the unit sphere so that the largest inner product becomes the smallest
distance. Every table cuts a few Gaussian projections into slots; their combination is the
bucket. Near a query, a difference along a Gaussian direction is Gaussian too, so each bucket
has an estimated chance to hold a neighbour, and a query visits its buckets in that order. How
many it visits is learned from a bounded sample of queries whose neighbours are found exactly.
What all tables find is ranked by the inner product of the original vectors.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from tagstream.sources.files import materialize

TABLES = 2
#: Slots that a projection is cut into, and their width; a vector on the unit sphere projects to about -2 to 2.
SLOTS, WIDTH = 4, 1.1
#: Projections per table: at least 3 (64 buckets), at most 6, and so many that a bucket has about ROWS vectors.
PROJECTIONS, ROWS = (3, 6), 16_384
#: Distance on the sphere for which chances are estimated: an angle of 60 degrees.
NEAR = 1.0
#: Queries that the number of visits is learned from.
SAMPLE = 256
#: Most vectors and most queries that one task compares at a time.
BLOCK = 16_384
RESULT = "query_id long, rank int, vec_id long, score double"


class Hashes:
    """Random projections of all tables for vectors of ``size`` numbers, none longer than ``longest``."""

    def __init__(self, size: int, longest: float, projections: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.longest, self.buckets = longest, SLOTS**projections
        self.directions = random.standard_normal((TABLES, size + 1, projections))
        self.shift = random.uniform(-WIDTH / 2, WIDTH / 2, (TABLES, 1, projections))

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        short = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", short, short)))
        at = np.column_stack([short, rest]) @ self.directions + self.shift
        slots = np.clip(np.floor(at / WIDTH).astype(int) + SLOTS // 2, 0, SLOTS - 1)
        return reduce(lambda bucket, k: bucket * SLOTS + slots[..., k], range(slots.shape[2]), 0)

    def visits(self, queries: np.ndarray) -> np.ndarray:
        """All buckets of each table for each query, likeliest to hold a neighbour first."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        at = unit @ self.directions[:, :-1] + self.shift
        edges = (np.arange(1, SLOTS) - SLOTS // 2) * WIDTH
        # A logistic curve stands in for the Gaussian distribution function.
        below = 1 / (1 + np.exp(-1.702 * (edges - at[..., None]) / NEAR))
        chance = np.log(np.maximum(np.diff(below, axis=-1, prepend=0, append=1), 1e-30))
        total = np.zeros((*at.shape[:2], 1))
        for k in range(at.shape[2]):
            total = (total[..., None] + chance[:, :, k, None]).reshape(*at.shape[:2], -1)
        return np.argsort(-total, axis=-1, kind="stable")


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.float64)


def best_pairs(queries: np.ndarray, query_ids, vectors: np.ndarray, ids, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its ``k`` best vectors: their positions (query, vector) and inner products.

    Equal products go to the smaller id; a query doesn't find its own id.
    """
    order = np.argsort(ids, kind="stable")
    # Of equal vectors only the k + 1 smallest ids can be among the best.
    _, same = np.unique(vectors[order].view(f"V{vectors.shape[1] * 8}").ravel(), return_inverse=True)
    by_value = np.argsort(same, kind="stable")
    nth = np.arange(len(same)) - np.searchsorted(same[by_value], same[by_value])
    chosen = order[np.sort(by_value[nth <= k])]
    some, some_ids, found = vectors[chosen], ids[chosen], []
    for at in range(0, len(queries), 256):
        part = queries[at : at + 256]
        products = part @ some.T
        products[query_ids[at : at + 256, None] == some_ids] = -np.inf
        least = np.partition(products, -k, axis=1)[:, -k] if len(some) > k else np.full(len(part), -np.inf)
        # Products may differ in their last bits from those computed below.
        slack = 1e-12 * np.linalg.norm(part, axis=1) * np.linalg.norm(some, axis=1).max()
        i, j = np.nonzero((products >= (least - slack)[:, None]) & (products > -np.inf))
        exact = (part[i] * some[j]).sum(axis=1)
        ranked = np.lexsort((some_ids[j], -exact, i))
        i, j, exact = i[ranked], j[ranked], exact[ranked]
        top = np.arange(len(i)) - np.searchsorted(i, i) < k
        found.append((i[top] + at, chosen[j[top]], exact[top]))
    return tuple(map(np.concatenate, zip(*found)))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that can be compared.

    Left out are null ids, and vectors that are null, empty, all zero or hold a null or
    non-finite number. Of rows with one id, the smallest vector counts.
    """
    is_number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    fit = F.col("vec_id").isNotNull() & F.forall("embedding", is_number) & F.exists("embedding", lambda x: x != 0)
    return vectors.where(fit).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def nearest_vectors(vectors: DataFrame, is_query, k: int = 20, recall: float = 0.96) -> DataFrame:
    """The ``k`` vectors with the largest inner product that are found for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go by the
    smaller id. A query isn't its own neighbour, and gets all others if there are fewer than
    ``k``. About a share ``recall`` of the true neighbours is found. See ``usable_vectors`` for
    rows that take no part; nor do vectors of another length than most have. An empty table
    gives no rows.
    """
    spark = vectors.sparkSession
    rows = materialize(usable_vectors(vectors))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.max(length).alias("longest"))
    most = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    if most is None:
        return spark.createDataFrame([], RESULT)
    rows = rows.where(F.size("embedding") == most["size"])
    queries = rows.where(is_query)
    wanted = int(np.ceil(np.log(most["n"] / ROWS) / np.log(SLOTS)))
    hashes = Hashes(most["size"], most["longest"], min(max(wanted, PROJECTIONS[0]), PROJECTIONS[1]))
    visits = _visits_needed(rows, queries, hashes, k, recall)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                for table, bucket in enumerate(hashes.of_rows(_matrix(batch["embedding"]))):
                    yield batch.assign(bucket=table * hashes.buckets + bucket)

    def probes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                for table, order in enumerate(hashes.visits(_matrix(part["embedding"])) + first_bucket):
                    # A query goes on until it has passed k other vectors, or all there are.
                    passed = np.cumsum(held[order], axis=1)
                    enough = np.maximum(visits, 1 + (passed <= k).sum(axis=1))
                    yield part.assign(bucket=[buckets[:n] for buckets, n in zip(order, enough)])

    kind = rows.schema["embedding"].dataType.simpleString()
    index = rows.mapInPandas(hashed, f"vec_id long, embedding {kind}, bucket int")
    # At most 8,192 counts, however many vectors there are.
    held, first_bucket = np.zeros(TABLES * hashes.buckets, int), np.arange(TABLES)[:, None, None] * hashes.buckets
    for bucket, count in index.groupBy("bucket").count().collect():
        held[bucket] = count
    # A bucket with many vectors is dealt over several tasks, and so are very many queries.
    parts = [(int(b), int(-(-held[b] // BLOCK))) for b in np.flatnonzero(held)]
    parts = F.broadcast(spark.createDataFrame(parts, "bucket int, parts int"))
    turns = -(-queries.count() // BLOCK)
    upto = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    index = index.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    index = index.select("bucket", "part", upto(F.lit(max(turns, 1))).alias("turn"), "vec_id", "embedding")
    asked = queries.mapInPandas(probes, f"vec_id long, embedding {kind}, bucket array<int>")
    asked = asked.select(F.pmod(F.xxhash64("vec_id"), F.lit(max(turns, 1))).cast("int").alias("turn"), "vec_id", "embedding", F.explode("bucket").alias("bucket"))
    asked = asked.join(parts, "bucket").select("bucket", upto(F.col("parts")).alias("part"), "turn", "vec_id", "embedding")

    def compare(near: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if near.empty or wanted.empty:
            return pd.DataFrame(columns=["query_id", "vec_id", "score"])
        ids, asking = near["vec_id"].to_numpy(), wanted["vec_id"].to_numpy()
        i, j, score = best_pairs(_matrix(wanted["embedding"]), asking, _matrix(near["embedding"]), ids, k)
        return pd.DataFrame({"query_id": asking[i], "vec_id": ids[j], "score": score})

    keys = ["bucket", "part", "turn"]
    found = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    # Several tables may find the same vector; it then takes one rank.
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k).dropDuplicates(["query_id", "rank"])
    return ranked.select("query_id", "rank", "vec_id", "score")


def _visits_needed(rows: DataFrame, queries: DataFrame, hashes: Hashes, k: int, recall: float) -> int:
    """Buckets per table in which the sampled queries find a share ``recall`` of their neighbours."""
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    if sample.empty:
        return 1
    asked, ids = _matrix(sample["embedding"]), sample["vec_id"].to_numpy()
    visit = np.argsort(hashes.visits(asked), axis=-1).astype(np.int32)  # when each bucket's turn comes

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = _matrix(batch["embedding"])
                i, j, score = best_pairs(asked, ids, vectors, batch["vec_id"].to_numpy(), k)
                bucket = hashes.of_rows(vectors)
                first = np.min([visit[t, i, bucket[t, j]] for t in range(TABLES)], axis=0)
                yield pd.DataFrame({"query": i, "score": score, "visit": first + 1})

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "visit"))
    best = rows.mapInPandas(exact, "query int, score double, visit int").withColumn("rank", rank).where(F.col("rank") <= k)
    return int(np.ceil(best.agg(F.percentile("visit", F.lit(recall))).first()[0] or 1))
