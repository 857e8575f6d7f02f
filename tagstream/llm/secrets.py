"""Find passwords, keys and tokens in texts by patterns and by a conditional random field.

Patterns find the known forms. A linear-chain conditional random field tags words and signs as
the begin, inside or outside of a secret, from their shape, their neighbours and the file, so
that it also finds secrets of forms that no pattern lists, signs inside them included. It learns
from what the patterns find in the texts, and from made-up secrets and harmless look-alikes that
are put between the texts' own words.
"""

import random
import re
from bisect import bisect_right
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

PATTERNS = {
    "assign": (
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]{12,}"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
#: The kind of the spans that only the random field finds.
LEARNED = "learned"
KINDS = [*PATTERNS, LEARNED]

BEGIN, INSIDE, OUTSIDE = range(3)
#: Features are told apart by a hash of so many values.
SLOTS = 1 << 13
#: Tokens of a window that are learned from, at most.
LONGEST = 40
#: Words on each side of a conspicuous place that the random field looks at.
AROUND = 4
_WORD = re.compile(r"\S+")
_TOKEN = re.compile(r"[^\W_]+|([^\w\s]|_)\1*")
_KEYWORDS = "pass secret token key credential auth pwd login".split()
_KEYWORD = re.compile("|".join(_KEYWORDS), re.I)
#: Digits and signs that assign; a capital inside a word.
_DIGITS, _CAPITAL = re.compile(r"[0-9]+|[=:]+"), re.compile(r"[A-Z](?<=[a-z][A-Z])")
#: A stretch that a value may fill, and the signs that can end a sentence after it.
_STRETCH = re.compile(r"[^\s\"'`=:,;]+")
_TAIL = ".!?*#$%&|<>()[]{}-_/+~@^"


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every pattern match that is long enough, by start, then kind."""
    found, assigns = [], _has_keyword(text)
    for kind, (pattern, group, least) in PATTERNS.items():
        if kind == "assign" and not assigns:
            continue
        found += [(kind, *m.span()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return ordered(found)


def ordered(spans: list) -> list:
    """Spans by start, then by kind as listed in ``KINDS``."""
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _has_keyword(text: str) -> bool:
    """Whether a keyword may be there; much faster than the pattern, which then finds its place."""
    low = text.lower()
    return any(word in low for word in _KEYWORDS)


def conspicuous_places(text: str) -> list[int]:
    """Where keywords, signs that assign, digits beside letters and capitals inside words stand."""
    beside = lambda m: m[0][0] in "=:" or text[max(0, m.start() - 1) : m.start()].isalpha() or text[m.end() : m.end() + 1].isalpha()
    places = [m.start() for m in _DIGITS.finditer(text) if beside(m)] + [m.start() for m in _CAPITAL.finditer(text)]
    return sorted(places + ([m.start() for m in _KEYWORD.finditer(text)] if _has_keyword(text) else []))


def windows(text: str) -> list[list[tuple[int, int]]]:
    """Start and end of the tokens around conspicuous places; places near each other share a window.

    All other tokens are outside by definition, so a text's time follows its length.
    """
    places = conspicuous_places(text)
    words = [m.span() for m in _WORD.finditer(text)] if places else []
    starts, ranges = [a for a, _ in words], []
    for place in places:
        at = bisect_right(starts, place) - 1
        if ranges and at - AROUND <= ranges[-1][1]:
            ranges[-1][1] = at + AROUND
        else:
            ranges.append([max(0, at - AROUND), at + AROUND])
    upto = lambda i: words[min(i, len(words) - 1)][1]
    return [[m.span() for m in _TOKEN.finditer(text, words[a][0], upto(b))] for a, b in ranges]


def shape(word: str) -> tuple[str, int]:
    """The kinds of characters in a word and how often they change, a first capital aside."""
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "s" for c in word]
    if kinds[:2] == ["u", "l"]:
        kinds[0] = "l"
    return "".join(sorted(set(kinds))), sum(a != b for a, b in zip(kinds, kinds[1:]))


@lru_cache(1 << 16)
def _slot(feature: str) -> int:
    return crc32(feature.encode()) % SLOTS


def token_features(text: str, tokens: list[tuple[int, int]], keyword_share: float):
    """For each token the slots of its features: its own, its stretch's, its neighbours' and the file's."""
    end = stop = keyword = -1
    file, about = f"file={min(3, int(keyword_share * 1000))}", []
    for i, (a, b) in enumerate(tokens):
        new = a >= end
        if new:
            found = _STRETCH.match(text, a)
            value = found[0].rstrip(_TAIL) if found else ""
            end, stop = (found.end() if found else b), a + len(value)
            kinds, turns = shape(value)
            before = [text[slice(*t)] for t in tokens[max(0, i - 3) : i]]
            told = [t for t in before if t not in ('"', "'", "`")][-1:]
            near = 0 <= i - keyword <= 8 if keyword >= 0 else False
            assigned = bool(told) and told[0] in ("=", ":")
            look = f"{kinds},{min(turns, 6) // 2}"
            address = "@" in value or "//" in value or value.startswith("www.")
            about = [f"kinds={kinds}", f"turns={min(turns, 9)}", f"length={min(len(value), 40) // 4}", f"near={near},{assigned}"]
            about += [f"look={look},{near},{assigned}", f"size={min(len(value), 24) // 6},{look}", f"address={address}", file]
        token = text[a:b]
        if token[0].isalnum():
            own = "word"
            if _KEYWORD.search(token) and new:
                keyword = i
        else:
            own = token[0]
        place = "after" if a >= stop else "first" if new else "later"
        place += "-glued" if i and a == tokens[i - 1][1] else ""
        yield [_slot(f) for f in (*about, f"place={place}", f"own={own},{place}", f"{place},{near},{assigned},{look}")]


@dataclass
class SecretTagger:
    """Weights of a linear chain: features by tag, and steps from tag to tag."""

    emit: np.ndarray
    step: np.ndarray

    def viterbi(self, scores: np.ndarray) -> list[int]:
        """The best tags for a run of tokens that stands between outside tokens."""
        best, back = scores[0] + self.step[OUTSIDE], []
        for row in scores[1:]:
            ways = best[:, None] + self.step
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + row
        tags = [int((best + self.step[:, OUTSIDE]).argmax())]
        for come in reversed(back):
            tags.append(int(come[tags[-1]]))
        return tags[::-1]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Start and end of each secret that the random field finds."""
        out, share = [], None
        for tokens in windows(text):
            share = keyword_share(text) if share is None else share
            scores = np.array([self.emit[row].sum(axis=0) for row in token_features(text, tokens, share)])
            for (start, end), tag in zip(tokens, self.viterbi(scores)):
                if tag == BEGIN:
                    out.append([start, end])
                elif tag == INSIDE:
                    out[-1][1] = end
        return [tuple(s) for s in out]


def keyword_share(text: str) -> float:
    """Keywords for each six characters, about a word."""
    return len(_KEYWORD.findall(text)) / max(1, len(text) / 6)


def _made_up(choose: random.Random, words: list[str]) -> tuple[str, str]:
    """A phrase with a secret, and the secret; or a harmless phrase that looks like one, and nothing."""
    letters, digits, signs = "abcdefghijklmnopqrstuvwxyz", "0123456789", "!#$%&*@^-_?~+/."
    run = lambda kinds, least, most: "".join(choose.choices(kinds, k=choose.randint(least, most)))
    part = lambda: choose.choice([run(letters, 3, 7).title(), run(letters + digits, 3, 8), run(digits, 1, 4), run(letters + letters.upper(), 3, 8)])
    name = choose.choice("password passwd pwd passphrase secret token key auth credential login api_key access_key".split())
    name = choose.choice([name, name.upper(), name.title()])
    sign, quote = choose.choice([" = ", "=", ": ", ":", " is ", " "]), choose.choice(["", '"', "'"])
    word = choose.choice(words)
    if choose.random() < 0.4:
        harmless = [
            f"{name}{sign}{quote}{word}{quote}", f"{word}{sign}{quote}{choose.choice(words)}{quote}", f"{word} {name} {choose.choice(words)}",
            f"{word}: {run(digits, 1, 8)}", f"{run(letters, 2, 6).title()}{run(letters, 3, 7).title()}", f"{run(digits, 1, 3)}{run(letters, 1, 3)}",
            f"{run(letters, 3, 8)}.{run(digits, 1, 3)}@{run(letters, 3, 8)}{run(digits, 0, 2)}.{run(letters, 2, 7)}.com", f"{run(letters.upper(), 1, 5)}-{run(digits, 1, 5)}",
            f"{word} {choose.randint(0, 23)}:{choose.randint(10, 59)}", f"({run(digits, 3, 4)}) {run(digits, 3, 4)}-{run(digits, 4, 4)} {word}: {word}",
            f"20{run(digits, 2, 2)}-{run(digits, 2, 2)}-{run(digits, 2, 2)}", ".".join(run(digits, 1, 3) for _ in range(choose.randint(2, 4))),
            f"http://{run(letters, 3, 9)}.org/{run(letters + digits, 3, 9)}?{run(letters, 1, 5)}={run(letters + digits, 1, 5)}",
        ]
        return choose.choice(harmless), ""
    values = [
        lambda: run(letters + letters.upper(), 10, 32), lambda: run(letters + letters.upper() + digits, 10, 40) + choose.choice(["", "=", "=="]), lambda: run("abcdef" + digits, 12, 40),
        lambda: run(letters + digits, 8, 24), lambda: "".join(p for _ in range(choose.randint(2, 4)) for p in (part(), run(signs, 1, 1)))[:-1] + run(digits, 1, 3),
    ]
    kind = choose.choice([0, 1, 2, 3, 4, 4])
    value = values[kind]()
    bare = choose.random() < 0.15 and len(value) >= 12 and kind in (1, 4)
    return (value if bare else f"{name}{sign}{quote}{value}{quote}"), value


def training_chains(text: str, made: int = 3, own: int = 4) -> list[tuple[list, list]]:
    """Feature slots and tags of windows of a text: ``own`` ones at most, and ``made`` with made-up phrases.

    Own windows with a keyword but without a pattern match could hold an unknown secret and are left out.
    """
    choose, share = random.Random(crc32(text.encode("utf-8", "surrogatepass"))), keyword_share(text)
    values = [m.span(group) for p, group, least in PATTERNS.values() for m in p.finditer(text) if len(m[group]) >= least]
    chains = []

    def add(text, tokens, values):
        told = [any(a <= s and e <= b for a, b in values) for s, e in tokens]
        tags = [OUTSIDE if not t else INSIDE if k and told[k - 1] else BEGIN for k, t in enumerate(told)]
        chains.append((list(token_features(text, tokens, share)), tags))

    found = windows(text)
    for tokens in choose.sample(found, min(own, len(found))):
        a, b = tokens[0][0], tokens[-1][1]
        near = [v for v in values if v[0] < b and v[1] > a]
        if near or not _KEYWORD.search(text, a, b):
            add(text, tokens, near)
    words = [m[0] for m in re.finditer(r"\b[^\W\d_]{2,12}\b", text)] or ["and"]
    for _ in range(made):
        phrase, value = _made_up(choose, words)
        before, after = (" ".join(choose.choices(words, k=6)) for _ in range(2))
        context = f"{before} {phrase}{choose.choice(['', '', '.', ',', '!!', '###'])} {after}"
        at = len(before) + 1 + phrase.rfind(value)
        for tokens in windows(context):
            add(context, tokens, [(at, at + len(value))] if value else [])
    return chains


def fit_tagger(docs: DataFrame, max_rows: int = 2_000, steps: int = 250) -> SecretTagger:
    """Learn from about ``max_rows`` different texts at most, chosen by hash.

    Executors turn them into windows of feature numbers, which are all that reaches the driver.
    Without texts the tagger finds nothing.
    """
    pool = docs.where(F.col("text").rlike(r"\d|[=:]|[a-z][A-Z]")).select("text")
    total = max(1, pool.count())
    # Few texts get more made-up phrases each, so that there are always about as many.
    share, made = min(1.0, max_rows / total), min(500, -(-3 * max_rows // min(total, max_rows)))
    chosen = pool.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30))).distinct()

    def label(batches):
        for batch in batches:
            chains = [chain for text in batch["text"] for chain in training_chains(text, made)]
            packed = [(np.array(slots[:LONGEST], np.int16).tobytes(), bytes(tags[:LONGEST])) for slots, tags in chains]
            yield pd.DataFrame(packed, columns=["slots", "tags"])

    seen = chosen.mapInPandas(label, "slots binary, tags binary").collect()
    # In a fixed order, as rows arrive in any.
    chains = sorted((bytes(r["slots"]), bytes(r["tags"])) for r in seen)
    return climb([(np.frombuffer(s, np.int16).reshape(len(t), -1), np.frombuffer(t, np.uint8)) for s, t in chains], steps)


def climb(chains: list[tuple[np.ndarray, np.ndarray]], steps: int, batch: int = 250) -> SecretTagger:
    """Maximise the conditional likelihood of the tags by Adam on batches of windows."""
    theta, choose = np.zeros((SLOTS + 3, 3)), np.random.default_rng(7)
    theta[:SLOTS, OUTSIDE], theta[SLOTS + OUTSIDE, INSIDE] = 0.01, -50.0
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for turn in range(1, steps + 1 if chains else 1):
        some = [chains[i] for i in choose.integers(0, len(chains), batch)]
        longest = max(len(tags) for _, tags in some)
        # Places after a window's end are certainly outside.
        scores, told = np.full((batch, longest, 3), [-1e4, -1e4, 0.0]), np.full((batch, longest), OUTSIDE)
        slots = np.concatenate([s for s, _ in some])
        filled = np.arange(longest) < np.array([len(t) for _, t in some])[:, None]
        scores[filled], told[filled] = theta[slots].sum(axis=1), np.concatenate([t for _, t in some])
        single, double = marginals(scores, theta[SLOTS:])
        error = (np.eye(3)[told] - single)[filled] / batch
        slope = np.zeros_like(theta)
        for tag in range(3):
            slope[:SLOTS, tag] = np.bincount(slots.ravel(), np.repeat(error[:, tag], slots.shape[1]), SLOTS)
        ends = np.full((batch, 1), OUTSIDE)
        path = np.hstack([ends, told, ends])
        np.add.at(slope, (SLOTS + path[:, :-1].ravel(), path[:, 1:].ravel()), 1 / batch)
        slope[SLOTS:] -= double / batch
        slope -= 1e-5 * theta
        slope[SLOTS + OUTSIDE, INSIDE] = 0.0
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta += 0.05 * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
    return SecretTagger(theta[:SLOTS], theta[SLOTS:])


def marginals(scores: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of each tag at each place of each chain, and the expected steps of all, ends included."""
    n, ahead, behind = scores.shape[1], np.empty_like(scores), np.empty_like(scores)
    ahead[:, 0], behind[:, -1] = scores[:, 0] + step[OUTSIDE], step[:, OUTSIDE]
    for i in range(1, n):
        ahead[:, i] = scores[:, i] + np.logaddexp.reduce(ahead[:, i - 1, :, None] + step, axis=1)
        behind[:, n - 1 - i] = np.logaddexp.reduce(step + (scores[:, n - i] + behind[:, n - i])[:, None], axis=2)
    total = np.logaddexp.reduce(ahead[:, -1] + step[:, OUTSIDE], axis=1)[:, None, None]
    single = np.exp(ahead + behind - total)
    double = np.exp(ahead[:, :-1, :, None] + step + (scores + behind)[:, 1:, None] - total[..., None]).sum(axis=(0, 1))
    double[OUTSIDE] += single[:, 0].sum(axis=0)
    double[:, OUTSIDE] += single[:, -1].sum(axis=0)
    return single, double


def find_secrets(docs: DataFrame, tagger: SecretTagger, column: str = "secrets") -> DataFrame:
    """``docs`` with ``column``: kind, start and end (characters, end exclusive) of each one.

    Pattern matches always stay; the tagger adds spans of kind ``learned`` that do not lie within
    one of them, so that a secret is also covered where a pattern ends too soon. Null and empty
    texts have none; repeated rows get equal lists. A column of that name is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            known = pattern_spans(text or "")
            more = [s for s in held.value.spans(text or "") if not any(a <= s[0] and s[1] <= b for _, a, b in known)]
            spans = ordered([*known, *((LEARNED, a, b) for a, b in more)])
            out.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
        return pd.Series(out, dtype=object)

    return docs.withColumn(column, scan("text"))


def redact(text_column: str = "text", spans_column: str = "secrets", mark: str = "[SECRET]"):
    """The text with every found span replaced by ``mark``; overlapping spans give one mark."""

    @F.pandas_udf("string")
    def cover(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            parts, at = [], 0
            for start, end in sorted((s["start"], s["end"]) for s in found if text):
                if start >= at:
                    parts += [text[at:start], mark]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pd.Series(out, dtype=object)

    return cover(text_column, spans_column)
