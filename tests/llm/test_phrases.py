"""Phrase mining against a plain count of all phrases."""

import random
import re
from collections import Counter

import pytest

from tagstream.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n int, shard int"


def frame(spark, texts):
    """Texts with their language, and extra columns whose names the mining uses itself."""
    return spark.createDataFrame([(i, t, lang, "x", 1, 2) for i, (t, lang) in enumerate(texts)], SCHEMA)


def recount(texts, least, longest=4, top=2000):
    counts, total = Counter(), Counter()
    for text, lang in texts:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    found = {p: n for p, n in counts.items() if n >= least and len(p) > 2}
    rows = []
    for (lang, *words), a in found.items():
        covers = lambda q: q[0] == lang and len(q) > len(words) + 1 and any(list(q[i : i + len(words)]) == words for i in range(1, len(q)))
        if any(covers(q) and 100 * n >= 80 * a for q, n in found.items()):
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        rows.append((lang, -score, -a, " ".join(words).encode(), l, r))
    out, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return out


@pytest.mark.parametrize("shards", [1, 2, 5])
def test_equals_a_plain_count(spark, shards):
    choose = random.Random(3)
    vocabulary = ["Alpha", "beta", "gamma", "délta", "É", "日本", "of", "the"]
    texts = []
    for i in range(150):
        words = choose.choices(vocabulary, range(1, 9), k=choose.randrange(60))
        texts.append(("".join(w + choose.choice([" ", " ", " ", "\t ", ", ", "\n", "."]) for w in words), choose.choice(["en", "de", None])))
    texts += [("new york city hall", "en")] * 12 + [("x x x x x x", "und")] * 3
    found = collocations(frame(spark, texts), least=9, top=40, shards=shards).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in found] == recount(texts, 9, top=40)


def test_odd_and_very_long_texts(spark):
    texts = [(None, "en"), ("", "en"), (" .,\n", "en"), ("one", None), ("left right " * 300_000, "en"), ("a" * 1_000_000 + " b", "en")]
    found = collocations(frame(spark, texts), least=30).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in found] == recount(texts, 30)


def test_empty_table(spark):
    assert collocations(frame(spark, [])).collect() == []
