"""Find licence notices in texts, also altered ones, and say which words they cover.

Notices are indexed by winnowed fingerprints: of every few neighbouring word triples only
the one with the smallest hash is kept. A text's triples look up this index to find
candidates, and only there a banded alignment matches words one by one. Licences of one
family share most of their words, so the few words that tell them apart must agree.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tagstream.llm.notices import all_notices

GRAM = 3
WINNOW = 2
_WORD = re.compile(r"[^\W_]+")
#: Words that make another licence of a notice if they are added to it.
VARIANTS = frozenset(
    "sharealike alike sa noncommercial commercial nc noderivatives noderivs derivatives derivs nd "
    "lesser library affero endorse advertising".split()
)
#: Names that must stand in the text if they stand in the notice, as must variants and numbers.
NAMES = frozenset(
    "apache mit isc bsd zlib boost unlicense mozilla mpl eclipse epl gpl lgpl agpl gnu cc cc0 zero creative clause".split()
)
#: A notice with more words is a full text: of its deciding words only the title's count.
FULL_TEXT = 400
TITLE = 8
MATCHES = "license string, notice int, coverage double, start long, end long"


def _triples(ids: np.ndarray) -> np.ndarray:
    """One number for every three neighbouring word ids."""
    ids = ids.astype(np.int64)
    return (ids[:-2] << 42) | (ids[1:-1] << 21) | ids[2:] if len(ids) >= GRAM else np.empty(0, np.int64)


def winnow(hashes: np.ndarray, window: int = WINNOW) -> list[int]:
    """Positions of the smallest value in every ``window`` neighbours, the last one on ties."""
    mixed = [crc32(int(h).to_bytes(8, "little")) for h in hashes]
    last = max(1, len(mixed) - window + 1) if mixed else 0
    return sorted({min(range(i, min(i + window, len(mixed))), key=lambda j: (mixed[j], -j)) for i in range(last)})


def align(text: np.ndarray, notice: np.ndarray, shift: int, band: int) -> list[tuple[int, int]]:
    """Pairs of positions of equal words in the longest common order near the diagonal ``shift``.

    Word ``i`` of the notice may only meet words ``i + shift - band`` to ``i + shift + band``
    of the text, so time and memory follow the length of the notice.
    """
    width = 2 * band + 1
    best = np.zeros((len(notice) + 1, width + 1), np.int32)
    near = np.full(len(notice) + width, -1, np.int64)
    first = shift - band
    a, b = max(0, first), min(len(text), first + len(near))
    near[a - first : max(a, b) - first] = text[a:b]
    for i in range(len(notice) - 1, -1, -1):
        ways = np.where(near[i : i + width] == notice[i], best[i + 1, :width] + 1, 0)
        np.maximum(ways[1:], best[i + 1, : width - 1], out=ways[1:])
        best[i, :width] = np.maximum.accumulate(ways[::-1])[::-1]
    pairs, i, k = [], 0, 0
    while i < len(notice) and k < width:
        at = i + shift - band + k
        if 0 <= at < len(text) and text[at] == notice[i] and best[i][k] == best[i + 1][k] + 1:
            pairs.append((at, i))
            i += 1
        elif best[i][k] == best[i][k + 1]:
            k += 1
        else:
            i, k = i + 1, k - 1
            if k < 0:
                break
    return pairs


class NoticeIndex:
    """Notices as word ids with an inverted index of their fingerprints."""

    def __init__(self, notices: dict[str, Iterable[str]]):
        self.ids: dict[str, int] = {}
        self.notices, self.index = [], defaultdict(list)
        for name, texts in notices.items():
            for text in texts:
                words = _WORD.findall(text.lower())
                ids = np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in words], np.int64)
                grams = _triples(ids)
                for at in winnow(grams):
                    self.index[int(grams[at])].append((len(self.notices), at))
                decide = [i for i, w in enumerate(words) if w in VARIANTS or w in NAMES or any(c.isdigit() for c in w)]
                self.notices.append((name, ids, decide if len(words) <= FULL_TEXT else []))
        self.keys = np.array(sorted(self.index), np.int64)
        self.variants = {self.ids[w] for w in VARIANTS if w in self.ids}

    def places(self, ids: np.ndarray) -> list[tuple[int, int, int]]:
        """Notice, diagonal and band of each place where enough fingerprints of a notice stand.

        Even with every fifth word replaced, a notice keeps about two fingerprints in eight words;
        one in eight is asked for, each from another place of the notice.
        """
        grams, shifts = _triples(ids), defaultdict(list)
        near = np.minimum(np.searchsorted(self.keys, grams), len(self.keys) - 1)
        for at in np.flatnonzero(self.keys[near] == grams) if len(self.keys) else ():
            for notice, place in self.index[int(grams[at])]:
                shifts[notice].append((int(at) - place, place))
        out = []
        for notice, found in sorted(shifts.items()):
            n = len(self.notices[notice][1])
            band, found, at = 2 + n // 8, sorted(found), 0
            while at < len(found):
                upto = bisect_right(found, (found[at][0] + band, n))
                low, high = found[at][0], found[upto - 1][0]
                if len({place for _, place in found[at:upto]}) >= max(1, n // 8):
                    out.append((notice, (low + high) // 2, band + (high - low + 1) // 2))
                at = upto
        return out

    def agrees(self, ids: np.ndarray, notice: int, pairs: list[tuple[int, int]]) -> bool:
        """Whether the words that tell this licence from others are there, and no other variant's."""
        _, words, decide = self.notices[notice]
        if not {i for _, i in pairs}.issuperset(decide):
            return False
        inner = pairs if len(words) <= FULL_TEXT else [p for p in pairs if p[1] < TITLE]
        if not inner:
            return True
        own = words if inner is pairs else words[:TITLE]
        return not (self.variants & set(ids[inner[0][0] : inner[-1][0] + 1].tolist())) - set(own.tolist())

    def find(self, text: str, least: float) -> list[tuple]:
        """Matches in ``text`` as rows of ``MATCHES``, by start; of overlapping ones the best.

        That is the one with the most words found, less those missing.
        """
        spans = [m.span() for m in _WORD.finditer(text)]
        ids = np.array([self.ids.get(text[a:b].lower(), 0) for a, b in spans], np.int64)
        found = []
        for notice, shift, band in self.places(ids):
            name, words, decide = self.notices[notice]
            near = set(ids[max(0, shift - band) : max(0, shift + band + len(words))].tolist())
            if not near.issuperset(words[decide].tolist()) or sum(w in near for w in words.tolist()) < least * len(words):
                continue
            pairs = align(ids, words, shift, band)
            coverage = len(pairs) / len(words)
            if coverage >= least and self.agrees(ids, notice, pairs):
                found.append((len(words) - 2 * len(pairs), -coverage, pairs[0][0], pairs[-1][0], name, notice))
        kept, taken = [], []
        for _, coverage, first, last, name, notice in sorted(found):
            if all(last < a or first > b for a, b in taken):
                taken.append((first, last))
                kept.append((name, notice, -coverage, spans[first][0], spans[last][1]))
        return sorted(kept, key=lambda m: m[3])


def find_licenses(docs: DataFrame, notices: dict[str, Iterable[str]] | None = None, least: float = 0.8) -> DataFrame:
    """One row for each notice found in a document, with all columns of ``docs``.

    ``notices`` has texts by licence name; without it, those of ``all_notices`` are used.
    ``coverage`` is the share of the notice's words found in order, at least ``least``;
    ``start`` and ``end`` are characters of the text, end exclusive. Null and empty texts
    hold no notice and give no row; repeated rows give their matches each. Notices under
    three words can't be found. Columns of ``docs`` with the new names are replaced.
    """
    index = docs.sparkSession.sparkContext.broadcast(NoticeIndex(notices or all_notices()))

    @F.pandas_udf(f"array<struct<{', '.join(c.replace(' ', ':', 1) for c in MATCHES.split(', '))}>>")
    def scan(texts: pd.Series) -> pd.Series:
        fields = [c.split()[0] for c in MATCHES.split(", ")]
        return pd.Series([[dict(zip(fields, m)) for m in index.value.find(t or "", least)] for t in texts], dtype=object)

    found = docs.withColumn("_match", F.explode(scan("text")))
    return found.withColumns({c.split()[0]: F.col(f"_match.{c.split()[0]}") for c in MATCHES.split(", ")}).drop("_match")
