"""Text operators on small rows, against brute force, exact round trips and planted cases."""

import os
import random
import re
import time
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagstream.llm import decontaminate, language, licenses, notices, packing, quality, secrets, sharding, similar, toxicity, url_filter

ORDINARY = "the of house river which under and many people walk over Monday green because little was here then with water".split()
RULES = [("allow", "com", "/"), ("block", "bad.com", "/x/"), ("block", "net", "/")]


def _words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def test_blocks_spread_over_redirects_and_canonical_links_unless_allowed(spark):
    canonical, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    pages = spark.createDataFrame([
        (1, "http://old.org/a", refresh.format("https://bad.com/x/1")),
        (2, "http://older.org/a#top", canonical.format("http://old.org/a")),
        (3, "http://mirror.org/b", canonical.format("http://q.net/b")),
        (4, "http://two.org/c", canonical.format("//q.net/c") + refresh.format("http://fine.com/c")),
        (5, "HTTP://WWW.Bad.COM/x/2?q#f", None), (6, None, None), (7, "no url", ""), (8, "http://alone.org", "<p>"),
    ], "page_id long, url string, html string")
    judged = url_filter.judge_pages(pages, url_filter.alias_links(pages), RULES).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged}
    assert [got[i][3] for i in range(1, 9)] == ["block", "block", "block", "allow", "block", "allow", "allow", "allow"]
    assert got[5][:3] == ("www.bad.com", "/x/2", "bad.com/x/") and got[6][:3] == ("", "", None) == got[7][:3]


def test_best_fit_plan_equals_placing_piece_by_piece():
    rng = random.Random(1)
    for _ in range(30):
        lengths = [rng.randint(1, 50) for _ in range(rng.randint(0, 200))]
        rooms = []
        for length in sorted(lengths, reverse=True):
            fits = [i for i, room in enumerate(rooms) if room >= length]
            if fits:
                rooms[min(fits, key=lambda i: rooms[i])] -= length
            else:
                rooms.append(50 - length)
        used = {}
        for length, a, b, each, first, offset in packing.best_fit_plan(Counter(lengths), 50):
            for r in range(b - a):
                used.setdefault(first + r // each, []).append((offset + r % each * length, length))
        assert sorted(50 - sum(n for _, n in s) for s in used.values()) == sorted(rooms)
        for slots in used.values():
            assert all(a + n == b for (a, n), (b, _) in zip(sorted(slots), sorted(slots)[1:]))


def test_packed_pieces_give_the_texts_back(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = ["one two three " * 40, "ü <|endoftext|> 漢字", "short"]
    packed = packing.pack(packing.token_pieces(docs(*texts), file, 32), 32).collect()
    encoding = packing.load_encoding(file)
    for doc_id, text in enumerate(texts, 1):
        own = sorted((r for r in packed if r.doc_id == doc_id), key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(encoding.encode(text, allowed_special="all")) + 1
        assert all(r.length == 32 for r in own[1:]) and [r.start for r in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
    assert Counter(r.doc_id for r in packed)[901] == 1 and Counter(r.doc_id for r in packed)[903] == 2


def test_a_new_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(3000).select(F.when(F.col("id") < 1000, 7).otherwise(F.col("id")).alias("key"))
    found = sharding.assign_shards(rows, "key", 5).collect()
    assert all(r.grown_shard in (r.shard, 5) for r in found) and {r.shard for r in found} == set(range(5))
    for shard in range(5):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))


def test_quality_counts_equal_brute_force_and_junk_is_dropped(spark, docs):
    rng = random.Random(2)
    good = [_words(rng, 60, 12) for _ in range(40)]
    junk = ["### ".join(f"z{rng.randrange(50)}" for _ in range(60)) for _ in range(20)]
    texts = [*good, *junk, "a b c d e f g h i " * 9, "x\ny\nx\n\n\nx", "one\x0btwo three"]
    trusted = spark.createDataFrame([(i,) for i in range(1, 31)], "doc_id long")
    got = {r.doc_id: r for r in quality.score_documents(docs(*texts), trusted).collect()}
    for doc_id, text in enumerate(texts, 1):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
        assert (got[doc_id].n_words, got[doc_id].n_repeat_words) == (len(words), len(covered))
        assert got[doc_id].n_dup_lines == len(lines) - len(set(lines))
    assert all(got[i].kept for i in range(1, 41)) and not any(got[i].kept for i in range(41, 62))
    assert got[901].base_failed and got[902].base_failed


def test_good_text_of_a_language_with_few_trusted_documents_is_kept(spark):
    rng = random.Random(8)
    text = lambda lang, kind: " ".join(f"{lang}{kind}{rng.randrange(300)}" for _ in range(80))
    rows = [(i, text("en", "g"), "en") for i in range(600)] + [(i, text("es", "g"), "es") for i in range(600, 900)]
    rows += [(i, text("es", "junk"), "es") for i in range(900, 940)] + [(i, text("de", "g"), "de") for i in range(940, 990)]
    trusted = spark.createDataFrame([(i,) for i in [*range(400), *range(600, 640), 940, 941]], "doc_id long")
    got = {r.doc_id: r.kept for r in quality.score_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), trusted).collect()}
    share = lambda a, b: sum(got[i] for i in range(a, b)) / (b - a)
    assert min(share(400, 600), share(640, 900)) > 0.95 and share(900, 940) == 0 and share(940, 990) == 1


def test_large_families_fall_apart_into_similar_texts(spark, docs, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 2_000)
    rng = random.Random(5)
    texts = [" ".join(rng.choice("abcdefghijkl") * 3 + str(rng.randrange(999)) for _ in range(60)) for _ in range(30)]
    texts.append(texts[0] + " end")
    shingler = similar.Shingler(4)
    sets = [shingler(text) for text in texts]
    member = spark.createDataFrame([(key, 1, len(found)) for key, found in sets], "key long, family long, n int")
    firsts = spark.createDataFrame([(key, i) for i, (key, _) in enumerate(sets)], "key long, row long")
    rows = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    left = similar.split_families(member, rows, firsts, 4, 85).collect()
    assert {r.key for r in left} == {sets[0][0], sets[-1][0]}
    assert len({r.family for r in left}) == 1


def test_texts_stay_in_place_when_few_copies_are_dropped(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (3, "g h i j k l"), (3, "g h i j k l"), (4, None), (4, None), (5, "")]
    kept = similar.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]
    assert "SortMergeJoin" not in kept._jdf.queryExecution().toString()


@pytest.mark.parametrize("size,percent,block", [(4, 85, similar.BLOCK), (5, 80, 5_000), (1, 50, 5_000)])
def test_similar_groups_equal_brute_force(docs, monkeypatch, size, percent, block):
    monkeypatch.setattr(similar, "BLOCK", block)
    rng = random.Random(size)
    texts = ["a b", "A  b", "a", "\x0b"]
    for _ in range(6):
        base = _words(rng, rng.randint(20, 90)).split()
        for _ in range(rng.randint(1, 60)):
            texts.append(" ".join(w if rng.random() > 0.02 else f"n{rng.randrange(10**6)}" for w in base))
    def shingled(text):
        words = text.lower().replace("\x0b", " ").split(" ")
        words = [w for w in words if w]
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    sets, group = [shingled(t) for t in texts], list(range(1, len(texts) + 1))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(docs(*texts), size, percent).collect()}
    assert [got[i + 1] for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group)]
    assert got[901] == (0, 901) and got[902] == (0, 902) and got[903] == (1, 903)


def test_quotes_with_replaced_words_are_found_and_removed(spark, docs):
    rng = random.Random(3)
    item = _words(rng, 30, 10**6)
    changed = " ".join("other" if i % 9 == 4 else w for i, w in enumerate(item.split()))
    texts = [_words(rng, 50) + " " + item.upper() + ". " + _words(rng, 9), "so: " + changed, _words(rng, 80), item[: len(item) // 6]]
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start) for r in decontaminate.find_quotes(docs(*texts), benchmark).collect()}
    assert found == {(1, 5, 50), (2, 5, 1)}
    left = decontaminate.remove_quoting(docs(*texts), benchmark)
    assert left.columns == ["doc_id", "text", "lang"] and left.count() == 7 and left.where("doc_id < 3").count() == 0


def test_notices_are_found_with_their_span_also_when_altered(docs):
    text = "Intro. Permission is hereby granted, free of cost, to any person who is obtaining a copy of this software and associated documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software. End"
    found = licenses.find_licenses(docs(text, "Licensed under CC BY-NC 4.0.", "no licence")).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license) for r in found] == [(1, "MIT"), (2, "CC-BY-NC-4.0")]
    assert text[found[0].start : found[0].end].startswith("Permission") and 0.8 <= found[0].coverage < 1


def test_licences_of_one_family_are_told_apart():
    index, known = licenses.NoticeIndex(notices.all_notices()), notices.SHORT
    found = lambda text: [m[0] for m in index.find("Before it. " + text + " After it.", 0.8)]
    gpl = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    assert found(gpl.format(2)) == ["GPL-2.0"] and found(gpl.format(3)) == ["GPL-3.0"]
    assert found("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.") == ["CC-BY-SA-4.0"]
    assert found("Released under the ISC License.") == ["ISC"] and found("Released under the Foo License.") == []
    for name, texts in notices.all_notices().items():
        for text in texts:
            assert found(text) == [name], text[:80]
    # With every twelfth word replaced, full texts are still the same licence or, if a deciding word is hit, none.
    for name in ("BSD-2-Clause", "BSD-3-Clause", "MIT", "ISC"):
        words = known[name][-1].split()
        assert found(" ".join("other" if i % 12 == 5 else w for i, w in enumerate(words))) == [name]


def test_secrets_keep_pattern_spans_and_add_learned_ones(docs):
    # All credentials here are made up for the test.
    rng = random.Random(4)
    made = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    texts = [f"{_words(rng, 20)} in 2024 token = {made()} and {rng.randrange(10**7)} more" for _ in range(60)]
    texts += [f"the key {made()[:30]} is new", "sum 1234567 of 20240110", "PASSWORD: 'abc12345x' password=short"]
    rows = docs(*texts)
    tagger = secrets.fit_tagger(rows)
    found = {r.doc_id: r for r in secrets.find_secrets(rows, tagger).withColumn("clean", secrets.redact()).collect()}
    assert [s.kind for s in found[1].secrets] == ["assign", "hex"] and "token" not in found[1].clean
    assert [s.kind for s in found[61].secrets] == ["learned"] and found[61].clean == "the key [SECRET] is new"
    assert found[62].secrets == [] == found[901].secrets and found[901].clean is None
    assert [texts[62][s.start : s.end] for s in found[63].secrets] == ["PASSWORD: 'abc12345x"]


def test_secrets_of_new_forms_are_found_whole_and_look_alikes_left(docs):
    # All credentials here are made up for the test.
    rng = random.Random(9)
    tagger = secrets.fit_tagger(docs(*[f"{' '.join(rng.choices(ORDINARY, k=30))} in {rng.randrange(3000)}." for _ in range(300)]))
    hidden = {
        'pwd = "QWxhZGRpbjpPcGVu" is new': "QWxhZGRpbjpPcGVu", "my password: S3cr3t!Pass#99 and more": "S3cr3t!Pass#99",
        "secret = 'abcdefgh1!xyz#9'": "abcdefgh1!xyz#9", "the key f3a9c0d27be14a6698ab3c21de55aa was lost": "f3a9c0d27be14a6698ab3c21de55aa",
    }
    for text, secret in hidden.items():
        assert secret in [text[a:b] for a, b in tagger.spans(text)], text
    for text in ("The key is hidden: look there.", "Call +1 (974) 555-3436 at 12:30", "write to me.34@mail7.example.com", "a token economy, 20kg of it", ""):
        assert tagger.spans(text) == [], text
    shown = secrets.find_secrets(docs(*hidden), tagger).withColumn("clean", secrets.redact()).where("doc_id < 900")
    assert not any(secret in r.clean for r in shown.collect() for secret in hidden.values())


def test_viterbi_and_chances_equal_those_over_all_tag_sequences():
    choose = np.random.default_rng(3)
    for n in (1, 2, 5):
        step, scores = choose.normal(size=(3, 3)), choose.normal(size=(n, 3))
        def weight(tags):
            path = [secrets.OUTSIDE, *tags, secrets.OUTSIDE]
            return sum(scores[i, t] for i, t in enumerate(tags)) + sum(step[a, b] for a, b in zip(path, path[1:]))
        every = {tags: weight(tags) for tags in product(range(3), repeat=n)}
        assert tuple(secrets.SecretTagger(np.zeros((1, 3)), step).viterbi(scores)) == max(every, key=every.get)
        total = sum(np.exp(w) for w in every.values())
        single, steps = secrets.marginals(scores[None], step)
        expected = [[sum(np.exp(w) for t, w in every.items() if t[i] == k) / total for k in range(3)] for i in range(n)]
        assert np.allclose(single[0], expected) and np.isclose(steps.sum(), n + 1)


def test_stated_links_are_resolved_and_decoded(spark):
    link = '<link rel="canonical" href="{}">'
    pages = spark.createDataFrame([
        (1, "http://bad.com/x/a?p=1&q=2", None), (2, "http://m.org/1", link.format("https://bad.com/x/a?p=1&amp;q=2")),
        (3, "http://m.org/2", link.format("http://bad.com/b/../x/./a?p=1&#38;q=2")), (4, "http://n.org/d/e/f", link.format("../../g/..")),
        (5, "http://n.org/", link.format("http://bad.com/../x/")), (6, "http://k.org/y?z", link.format("http://bad.com/x&#x2F;..")),
    ], "page_id long, url string, html string")
    links = {(r.a, r.b) for r in url_filter.alias_links(pages).collect()}
    assert links == {
        ("m.org/1", "bad.com/x/a?p=1&q=2"), ("m.org/2", "bad.com/x/a?p=1&q=2"), ("n.org/d/e/f", "n.org/"),
        ("n.org/", "bad.com/x/"), ("k.org/y?z", "bad.com/"),
    }
    judged = {r.page_id: r.verdict for r in url_filter.judge_pages(pages, url_filter.alias_links(pages), RULES[1:]).collect()}
    assert judged == {1: "block", 2: "block", 3: "block", 4: "block", 5: "block", 6: "allow"}


def test_a_phrase_repeated_many_times_is_scanned_fast():
    text = "the gnu general public license and a word " * 4000
    start = time.process_time()
    assert licenses.NoticeIndex(notices.all_notices()).find(text, 0.8) == []
    assert time.process_time() - start < 10


def test_texts_of_languages_without_trusted_ones_are_scored_too(spark):
    rng = random.Random(10)
    text = lambda lang, n=80: " ".join(f"{lang}{rng.randrange(300)}" for _ in range(n))
    rows = [(i, text("en"), "en") for i in range(200)] + [(i, text("fr"), "fr") for i in range(200, 300)]
    trusted = spark.createDataFrame([(i,) for i in range(100)], "doc_id long")
    found = quality.score_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), trusted).collect()
    french = [r for r in found if r.lang == "fr"]
    assert all(r.score != 0 for r in french) and np.mean([r.kept for r in french]) >= 0.98


def test_pairs_of_terms_make_a_text_toxic(spark, docs):
    # "blarg" and "zonk" stand for an insult and a group name; only both together are toxic.
    rng = random.Random(5)
    def text(*more):
        return " ".join([f"word{chr(97 + rng.randrange(26))}x" for _ in range(12)] + list(more))
    rows = [(text(*m), int(len(m) == 2)) for _ in range(150) for m in ((), ("blarg",), ("zonk",), ("blarg", "zonk"))]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"), steps=600)
    found = toxicity.score_toxicity(docs(text("blarg"), text("zonk"), text("blarg", "zonk")), model).collect()
    score = {r.doc_id: r.toxicity for r in found}
    assert score[3] > 0.7 > max(score[1], score[2]) and all(0 <= s <= 1 for s in score.values())


def test_languages_of_new_texts_are_told_apart(spark, docs):
    kinds = {"aa": "kalo mira tune sola", "bb": "schtr pfung krzt lbrn"}
    rng = random.Random(6)
    text = lambda lang: " ".join(rng.choices(kinds[lang].split(), k=15))
    rows = [(i, text(lang), lang) for i in range(40) for lang in kinds] + [(99, None, "aa"), (98, "x", None)]
    langs, shares = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = {r.doc_id: r for r in language.predict_languages(docs(text("aa"), text("bb"), "12 34 !"), langs, shares).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 901, 902)] == ["aa", "bb", "und", "und", "und"]
    assert np.isclose(np.exp(shares).sum(axis=0), 1).all() and found[1].score > 0.5


def test_different_texts_with_null_or_equal_ids_all_stay(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(None, "one two three four five six"), (None, "seven eight nine ten eleven twelve"), (5, "a b c d e f g"), (5, "h i j k l m n")]
    rows += [(7, long), (None, long + " more")]
    kept = similar.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["text"] for r in kept.collect()} >= {text for _, text in rows[:4]} and kept.count() == 5


def test_long_runs_of_white_space_keep_their_ids(monkeypatch):
    import regex

    encoding = packing.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = ["a" + " " * 60 + "b", "a" + "\n \t" * 30 + "b c", " " * 50, "x" + "\n" * 55, "\u3000" * 60 + "'s", "a" + " " * 70 + "b" + " " * 51 + "c"]
    whole = [packing.token_ids(encoding, t).tolist() for t in texts]
    monkeypatch.setattr(packing, "LONG_RUN", regex.compile(packing.LONG_RUN.pattern.replace("50000", "50")))
    assert [packing.token_ids(encoding, t).tolist() for t in texts] == whole
    monkeypatch.undo()
    spaces = packing.token_ids(encoding, "a" + " " * 1_000_000 + "b")
    assert encoding.decode(spaces.tolist()) == "a" + " " * 1_000_000 + "b"


def test_toxic_pairs_are_learned_though_neither_word_is_toxic_alone(spark):
    # Made-up words stand for insults and group names; only a text with both is toxic.
    choose = random.Random(2)
    name = lambda: "".join(choose.choices("abcdefghijklmnop", k=8))
    words, insults, groups = [name() for _ in range(1500)], [name() for _ in range(3)], [name() for _ in range(40)]
    plain = lambda *more: " ".join(choose.sample([*choose.choices(words, k=20), *more], 20 + len(more)))

    def texts(times):
        both = [(plain(choose.choice(insults), g), 1) for g in groups for _ in range(times)]
        alone = [(plain(w), 0) for g in groups for w in (g,) * 20 * times + (choose.choice(insults),) * 3 * times]
        return both + alone + [(plain(), 0) for _ in range(3000)]

    model = toxicity.fit_toxicity(spark.createDataFrame(texts(5), "text string, toxic int").repartition(4))
    scored = toxicity.score_toxicity(spark.createDataFrame(texts(1), "text string, toxic int"), model).collect()
    assert np.mean([r.toxicity >= 0.7 for r in scored if r.toxic]) >= 0.9
    assert np.mean([r.toxicity >= 0.7 for r in scored if not r.toxic]) <= 0.001


def test_quotes_of_items_of_any_length_equal_a_word_by_word_comparison(spark):
    choose = random.Random(8)
    words = [f"w{i}" for i in range(30)]
    items = {n: choose.choices(words, k=n) for n in range(20)}
    texts = []
    for n, item in items.items():
        for replaced in range(4):
            quote = list(item)
            for at in choose.sample(range(n), min(replaced, n)):
                quote[at] = "changed"
            texts.append(choose.choices(words, k=choose.randrange(5)) + quote + choose.choices(words, k=3))

    def quotes(text, item):
        width = min(13, len(item))
        for start in range(-len(item), len(text)):
            equal = [0 <= start + i < len(text) and text[start + i] == w for i, w in enumerate(item)]
            if width and max(sum(equal[i : i + width]) for i in range(len(item) - width + 1)) >= (width if width < 6 else 0.8 * width):
                return True

    expected = {(d, n) for d, text in enumerate(texts) for n, item in items.items() if quotes(text, item)}
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([*((n, " ".join(i)) for n, i in items.items()), (None, texts[70][0])], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_quotes(docs, benchmark).collect()} == expected
