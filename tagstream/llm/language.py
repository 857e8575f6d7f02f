"""Tell a text's language by multinomial naive Bayes over hashed character n-grams."""

import sys
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

BUCKETS = 1 << 16
#: Characters handled at once, so that memory stays flat whatever the length of a text.
CHUNK = 1 << 21
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter and a space otherwise."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(sys.maxunicode + 1)], np.uint32)


def gram_hashes(text: str) -> np.ndarray:
    """Buckets of the 1- to 3-grams of the lower-cased letters; runs of other characters are one space."""
    codes = _letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = codes[(codes != 32) | (np.append(np.uint32(0), codes[:-1]) != 32)].astype(np.uint64)
    if len(codes) < 3:
        return np.empty(0, np.int64)
    mixed, grams = np.zeros(len(codes), np.uint64), []
    for n in range(3):
        mixed = (mixed[: len(codes) - n] + codes[n:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        grams.append(mixed)
    return (np.concatenate(grams) >> np.uint64(48)).astype(np.int64)


def _spans(text: str):
    """The hashes of a text, a bounded part at a time."""
    for at in range(0, len(text), CHUNK):
        yield gram_hashes(text[at : at + CHUNK])


def fit_languages(labelled: DataFrame, rows_per_language: int = 2_000) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities, an array of ``BUCKETS`` rows.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``. At most ``rows_per_language``
    documents of each language, chosen by hash, are counted, on the executors; the driver
    receives one row for each language and bucket. Rows with a null text or lang are
    ignored; without any row there are no languages.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").count().withColumn("share", rows_per_language / F.col("count"))
    # A hash compared with the share keeps the sample near its bound without ranking rows.
    draw = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 30)) / float(1 << 30)
    sample = known.join(F.broadcast(sizes.select("lang", "share")), "lang").where(draw < F.col("share"))

    def count(batches):
        totals = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                held = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for grams in _spans(text):
                    held += np.bincount(grams, minlength=BUCKETS)
        for lang, held in totals.items():
            at = np.flatnonzero(held)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": held[at]})

    found = sample.select("text", "lang").mapInPandas(count, "lang string, bucket int, n long")
    found = found.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(found["lang"].unique())
    counts = np.full((BUCKETS, len(langs)), 0.5)
    counts[found["bucket"], np.searchsorted(langs, found["lang"])] += found["n"]
    return langs, np.log(counts / counts.sum(axis=0))


def predict_languages(docs: DataFrame, langs: list[str], log_shares: np.ndarray) -> DataFrame:
    """``docs`` with columns ``lang_pred`` and ``score``, the prediction's probability.

    A null text and one without a letter give ``und`` with score 0, as does every text if
    ``langs`` is empty. Ties go to the first language by name. Probabilities are taken per
    100 n-grams at most, because neighbouring n-grams do not vote independently. Columns of
    ``docs`` with the new names are replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(log_shares.astype(np.float32))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            total, n = np.zeros(len(langs)), 0
            for grams in _spans(text or ""):
                at, times = np.unique(grams, return_counts=True)
                total += times @ held.value[at]
                n += len(grams)
            if not n or not langs:
                out.append((UNKNOWN, 0.0))
                continue
            odds = np.exp((total - total.max()) * min(1, 100 / n))
            out.append((langs[int(odds.argmax())], float(1 / odds.sum())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    judged = docs.withColumn("_language", predict("text"))
    return judged.withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")
