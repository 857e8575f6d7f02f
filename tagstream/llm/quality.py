"""Keep documents that read more like trusted text than like the corpus at large.

Every document is scored by the log-likelihood ratio of its hashed words and word pairs
between two multinomials, one of trusted documents and one of the whole corpus, divided
by their number so that length plays no part. Both hold only documents of its own language,
so that a language with few trusted documents does not look like poor text. One half of the
trusted documents is counted, the other half shows how good text scores that was not
counted, which gives each language its threshold. Languages with few trusted documents share one
pair of multinomials, taken over all languages, and only their outliers fall under its threshold.
"""

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, functions as F

from tagstream.llm.text import SPACES, bind, words

BUCKETS = 1 << 14
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: A language is judged by itself if each half of its trusted documents has so many.
LEAST_TRUSTED = 10
#: So many languages at most are judged by themselves, those with the most trusted documents.
MOST_LANGUAGES = 32
LEAST_WORDS = 20


def rule_columns(text: Column) -> dict[str, Column]:
    """Counts for plain rules: characters in words, symbols, repeated lines and repeated words.

    ``n_repeat_words`` counts the words inside runs of eight words that the text holds more
    than once; ``n_dup_lines`` the lines with a word that equal an earlier line.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "word_chars": F.length(F.regexp_replace(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def repeated_words(tokens: Column) -> Column:
    """How many of the words lie in an eight-word window found twice or more.

    Windows are compared by 64-bit hashes and sorted, so that long texts take no more than
    n log n steps.
    """
    hashed = F.transform(tokens, lambda w: F.xxhash64(w))
    starts = F.sequence(F.lit(0), F.size(tokens) - WINDOW)

    def windows(h):
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    def covered(found):
        placed = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(x):
            same = lambda i, j: F.coalesce(F.get(x, i)["h"] == F.get(x, j)["h"], F.lit(False))
            again = F.filter(x, lambda _, i: same(i, i - 1) | same(i, i + 1))
            return F.array_sort(F.transform(again, lambda w: w["i"]))

        def total(at):
            step = lambda i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - F.get(at, i), F.lit(WINDOW)))
            return F.aggregate(F.transform(at, lambda _, i: step(i)), F.lit(0), lambda s, n: s + n)

        return bind(bind(placed, repeated), total)

    found = bind(
        bind(hashed, windows),
        lambda f: F.when(F.size(F.array_distinct(f)) == F.size(f), F.lit(0)).otherwise(covered(f)),
    )
    return F.when(F.size(tokens) <= WINDOW, F.lit(0)).otherwise(found).cast("long")


def gram_buckets(tokens: Column) -> Column:
    """The bucket of every word and of every pair of neighbouring words."""
    single = F.transform(tokens, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))
    pair = F.transform(tokens, lambda w, i: F.pmod(F.xxhash64(w, F.get(tokens, i + 1)), F.lit(BUCKETS)).cast("int"))
    return F.concat(single, pair)


def mean_ratio(tokens: Column, ratios: Column, number: Column) -> Column:
    """Mean of the log ratios of all grams, for the language of this number; 0 without words."""
    total = F.aggregate(gram_buckets(tokens), F.lit(0.0), lambda s, b: s + F.get(ratios, number * BUCKETS + b))
    return F.when(F.size(tokens) > 0, total / (2 * F.size(tokens))).otherwise(0.0)


def log_ratios(marked: DataFrame, count: int) -> Column:
    """Per language and bucket, the log of its share in counted documents over that in all.

    ``marked`` has ``text``, ``_number`` (of the language; ``count`` for all others) and
    ``_counted`` (null for other documents). Number ``count`` gets the ratios over all languages.
    The driver receives ``BUCKETS`` rows a language.
    """
    grams = marked.select("_number", "_counted", F.explode(bind(words(F.col("text")), gram_buckets)).alias("bucket"))
    found = grams.groupBy("_number", "bucket").agg(F.count("_counted").alias("good"), F.count(F.lit(1)).alias("all")).collect()
    good, every = Counter(), Counter()
    for r in found:
        for n in {r["_number"], count}:
            for key in ((n, r["bucket"]), n):
                good[key] += r["good"]
                every[key] += r["all"]
    ratios = [0.0] * (BUCKETS * (count + 1))
    # One imagined gram in each bucket, dealt as the corpus is, keeps rare buckets near zero.
    for n, bucket in (key for key in every if isinstance(key, tuple)):
        share = every[n, bucket] / every[n]
        ratios[n * BUCKETS + bucket] = math.log((good[n, bucket] + BUCKETS * share) / (good[n] + BUCKETS) / share)
    return F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")


def fit_quality(docs: DataFrame, trusted: DataFrame, trusted_rows: int = 20_000) -> tuple[Column, Column, Column]:
    """Columns over ``docs``: the log ratios, the number of a row's language and its threshold.

    ``trusted`` names trusted documents by ``doc_id``; at most ``trusted_rows`` of them,
    chosen by hash, are used, so that the list can be broadcast. Halves are told by the text,
    so that copies don't stand in both. The threshold is the lower one of two scores: the one
    that 1 % of the half not counted stay under, and the median less three times its distance
    to the lowest tenth, as few documents don't show the lowest score to expect. Languages
    with too few trusted documents share the last number; there all documents give the threshold.
    """
    chosen = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = F.broadcast(chosen.limit(trusted_rows).withColumn("_trusted", F.lit(1)))
    language = F.coalesce("lang", F.lit(""))
    counted = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
    sizes = docs.join(chosen, "doc_id").groupBy(language.alias("lang")).agg(
        F.count_if(counted).alias("counted"), F.count_if(~counted & (F.size(words(F.col("text"))) >= LEAST_WORDS)).alias("held")
    )
    least = F.least("counted", "held")
    names = sorted(r["lang"] for r in sizes.where(least >= LEAST_TRUSTED).orderBy(least.desc(), "lang").limit(MOST_LANGUAGES).collect())
    last = len(names)
    number = (F.array_position(F.array(*[F.lit(n) for n in names], language), language) - 1).cast("int")
    marked = docs.select("doc_id", "text", number.alias("_number"))
    ratios = log_ratios(marked.join(chosen, "doc_id", "left").withColumn("_counted", F.when(counted, F.col("_trusted"))), last)
    held = marked.join(chosen, "doc_id", "left").where((~counted & F.col("_trusted").isNotNull()) | (F.col("_number") == last)).withColumn("_tokens", words(F.col("text")))
    held = held.where(F.size("_tokens") >= LEAST_WORDS).select("_number", mean_ratio(F.col("_tokens"), ratios, F.col("_number")).alias("score"))
    spread = {r["_number"]: r["q"] for r in held.groupBy("_number").agg(F.percentile("score", [0.01, 0.1, 0.5]).alias("q")).collect()}
    lowest = [min(q[0], q[2] - 3 * (q[2] - q[1])) for q in (spread.get(n, (0.0, 0.0, 0.0)) for n in range(last + 1))]
    return ratios, number, F.get(F.array(*[F.lit(x) for x in lowest]), number)


def score_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` with word counts, ``score``, ``base_failed`` and ``kept``.

    A document fails the plain rules with under 20 words or with over 30 % of its words in
    repeated runs; null and empty texts fail so. Of the others, those that reach the threshold
    of their language (column ``lang``) are kept. In languages with too few trusted documents
    nothing shows how good text scores: there at most one in a hundred falls under the threshold. Rows
    are judged one by one, so repeated rows get equal results; columns of ``docs`` with the
    new names are replaced.
    """
    ratios, number, threshold = fit_quality(docs, trusted)
    tokens = F.col("_tokens")
    judged = docs.withColumns({**rule_columns(F.col("text")), "_tokens": words(F.col("text")), "_number": number})
    judged = judged.withColumns({
        "n_words": F.size(tokens).cast("long"),
        "n_repeat_words": repeated_words(tokens),
        "score": mean_ratio(tokens, ratios, F.col("_number")),
    })
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= threshold)
    ).drop("_tokens", "_number")
