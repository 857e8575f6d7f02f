"""The nearest-vector search against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagstream.llm.nearest import nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, bucket string, rank int"


def frame(spark, vectors, first=0):
    """Vectors with ids from ``first``, and extra columns whose names the search uses itself."""
    return spark.createDataFrame([(first + i, v, "x", 1) for i, v in enumerate(vectors)], SCHEMA)


def expected(vectors, queries, k):
    """Every query's best vectors by all products, ties by id."""
    rows = np.array(vectors)
    return {
        q: sorted(((-float((rows[q] * v).sum()), i) for i, v in enumerate(rows) if i != q))[:k] for q in queries
    }


def test_finds_nearly_all_neighbours_of_vectors_of_any_length(spark):
    random = np.random.default_rng(1)
    vectors = (random.standard_normal((900, 12)) * random.uniform(0.1, 5, (900, 1))).tolist()
    found = nearest_vectors(frame(spark, vectors), F.col("vec_id") % 10 == 0, k=10).toPandas()
    wanted = expected(vectors, range(0, 900, 10), 10)
    assert len(found) == 900 and sorted(found["rank"].unique()) == list(range(1, 11))
    pairs = {(q, i) for q, best in wanted.items() for _, i in best}
    assert len(pairs & set(zip(found["query_id"], found["vec_id"]))) >= 0.9 * len(pairs)
    for query, one in found.sort_values("rank").groupby("query_id"):
        exact = [float(np.dot(vectors[query], vectors[i])) for i in one["vec_id"]]
        assert one["score"].tolist() == pytest.approx(exact, abs=1e-12)
        assert list(zip(-one["score"], one["vec_id"])) == sorted(zip(-one["score"], one["vec_id"]))


def test_few_vectors_are_all_found(spark):
    vectors = [[1.0, 0.0], [0.0, 1.0], [-1.0, 0.0], [0.5, -3.0]]
    found = nearest_vectors(frame(spark, vectors), F.lit(True), k=20).orderBy("query_id", "rank").collect()
    wanted = expected(vectors, range(4), 20)
    assert [(r["query_id"], r["vec_id"]) for r in found] == [(q, i) for q in wanted for _, i in wanted[q]]


def test_many_equal_vectors_tie_by_id(spark):
    vectors = [[1.0, 1.0]] * 60 + [[1.0, -1.0]] * 5
    found = nearest_vectors(frame(spark, vectors), F.col("vec_id").isin(0, 40), k=5).orderBy("query_id", "rank").collect()
    assert [r["vec_id"] for r in found] == [1, 2, 3, 4, 5, 0, 1, 2, 3, 4]


def test_unusable_rows_take_no_part(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [1.0, float("nan")], [float("inf"), 1.0], [1.0, 2.0, 3.0]]
    rows = frame(spark, odd).unionByName(frame(spark, [[1.0, 0.0], [2.0, 1.0], [3.0, 0.0]], first=100))
    rows = rows.unionByName(frame(spark, [[3.0, 0.0]], first=102))  # a repeated row
    rows = rows.unionByName(spark.createDataFrame([(None, [9.0, 9.0], "x", 1)], SCHEMA))
    found = nearest_vectors(rows, F.lit(True), k=5).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in found] == [(100, 102), (100, 101), (101, 102), (101, 100), (102, 101), (102, 100)]


def test_empty_table(spark):
    assert nearest_vectors(frame(spark, []), F.lit(True)).collect() == []
