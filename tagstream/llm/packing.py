"""Pack tokenized documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for packing, so the plan is made over
that histogram: best fit, longest first, places all pieces of one length at once. Each
piece then takes the planned slot that its rank within its length names.
"""

import base64
import re
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tagstream.llm.ranks import with_position

PIECES = "doc_id string, piece int, start long, length int, ids_crc32 long"
PLAN = "length int, first_rank long, end_rank long, each long, first_sequence long, first_offset long"


#: How byte-level vocabularies of this family split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def load_encoding(ranks_file: str):
    """The tokenizer of a ``.tiktoken`` file; the end-of-text mark in a text is one token."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


#: Longer runs of white space are more than the splitting pattern can take.
LONG_RUN = re.compile(r"([\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,})")


def token_ids(encoding, text: str) -> np.ndarray:
    """The token ids of a whole text.

    A long run of white space is encoded apart, without its last character if a word follows:
    the vocabulary's pattern parts them there too, so the ids stay the same.
    """
    encode = lambda part: encoding.encode_to_numpy(part, allowed_special="all", disallowed_special=())
    parts = LONG_RUN.split(text)
    if len(parts) == 1:
        return encode(text)
    found = [encode(parts[0])]
    for run, rest in zip(parts[1::2], parts[2::2]):
        kept = len(run) - bool(rest)
        found += [encoding._encode_single_piece(run[:kept]), encode(run[kept:] + rest)]
    return np.concatenate(found)


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """The token ids of each text with ``end_id`` after them, cut into pieces that fit.

    ``ranks_file`` is a byte-pair vocabulary that every executor can read. A null text counts as
    empty and gives one piece, the end id alone. A document over ``capacity`` tokens is cut
    into full pieces, of which only the first may be shorter.
    """

    def cut(batches):
        encoding = load_encoding(ranks_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(token_ids(encoding, text or ""), end_id).astype("<u4")
                starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    # A nullable id must not pass through floating point, so it travels as text.
    ids = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    return ids.mapInPandas(cut, PIECES).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple]:
    """Slots for ``counts`` pieces of each length, as rows of ``PLAN``; offsets leave no gaps.

    Ranks ``first_rank`` to ``end_rank`` (exclusive) of a length go ``each`` to a sequence,
    from ``first_sequence`` on, side by side from ``first_offset``. The result is that of
    placing piece by piece, longest first, each where the least room remains.
    """
    rooms = defaultdict(list)  # free tokens: ranges of sequences (first, how many)
    plan, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        for room in [*sorted(r for r in rooms if r >= length and rooms[r]), None]:
            if room is None:
                room = capacity
                more = -(-left // (capacity // length))
                if more:
                    rooms[room].append((sequences, more))
                    sequences += more
            while left and rooms[room]:
                first, many = rooms[room].pop()
                each = min(room // length, left)
                used = min(many, left // each)
                plan.append((length, rank, rank + used * each, each, first, capacity - room))
                rank, left = rank + used * each, left - used * each
                rooms[room - each * length].append((first, used))
                if many > used:
                    rooms[room].append((first + used, many - used))
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` where each one goes.

    ``pieces`` has a ``length`` from 1 to ``capacity``, ``doc_id``, ``piece`` and
    ``ids_crc32``. The driver plans over at most ``capacity`` counts; the plan's size is
    bounded by ``capacity`` too, however many pieces there are.
    """
    ranked = with_position(pieces, "length", ["doc_id", "piece", "ids_crc32"], "_rank")
    counts = {r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(best_fit_plan(counts, capacity), PLAN).withColumnRenamed("length", "_length")
    fits = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("end_rank"))
    nth = F.col("_rank") - F.col("first_rank")
    return ranked.join(F.broadcast(plan), fits).select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("each") * F.col("length")).alias("offset"),
    )
