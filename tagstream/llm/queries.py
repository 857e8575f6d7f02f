"""The text operators applied to whole tables of a folder of landed Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagstream.llm import decontaminate, language, licenses, nearest, packing, phrases, quality, secrets, sharding, similar, toxicity, url_filter
from tagstream.llm.text import id_remainder
from tagstream.sources.files import table_path

#: The rules that the page report applies.
PAGE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be crawled: its host, path, deciding rule and verdict."""
    pages = _table(spark, tables_dir, "pages")
    judged = url_filter.judge_pages(pages, url_filter.alias_links(pages), PAGE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"))


def pack_documents(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pieces of ``docs`` with their place in sequences of ``capacity`` tokens."""
    packed = packing.pack(packing.token_pieces(docs, _vocabulary(), capacity), capacity)
    return packed.withColumn("length", F.col("length").cast("long"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of each document and whether it is kept for training."""
    trusted = _table(spark, tables_dir, "labels").where("quality = 1")
    judged = quality.score_documents(_table(spark, tables_dir, "documents"), trusted)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard of 16, its slot there, and its shard if there were 17."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.assign_shards(rows, "doc_id", 16)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, learned from labelled documents outside the held-out third."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    model = toxicity.fit_toxicity(labelled_texts(docs.where(~held_out), _table(spark, tables_dir, "labels")))
    scored = toxicity.score_toxicity(docs.withColumn("held_out", held_out), model, "score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """Texts with their toxicity label, for at most ``max_rows`` labels chosen by hash."""
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from labelled documents outside the held-out quarter."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    langs, log_shares = language.fit_languages(docs.where(~held_out))
    judged = language.predict_languages(docs.drop("lang").withColumn("held_out", held_out), langs, log_shares)
    return judged.select("doc_id", "held_out", "lang_pred", "score")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents: which one, how much of it, and where."""
    found = licenses.find_licenses(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.drop("text")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts by pattern, a digest of these, and all spans."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.fit_tagger(docs)).drop("text")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = {f"n_{k}": F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long") for k in secrets.PATTERNS}
    base = F.filter("secrets", lambda s: s["kind"] != secrets.LEARNED)
    return found.withColumns({**counts, "base_sha256": F.sha2(joined(base), 256), "spans": joined(F.col("secrets"))}).drop("secrets")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by four-word shingles."""
    found = similar.similar_groups(_table(spark, tables_dir, "documents"), size=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def benchmark_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents quote which benchmark items, and where."""
    found = decontaminate.find_quotes(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.drop("row")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth embedding."""
    return nearest.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of each language in the documents."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))
