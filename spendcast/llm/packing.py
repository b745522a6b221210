"""Pack tokenised documents into fixed-length training sequences by harmonic packing.

A piece of ``n`` tokens belongs to class ``capacity // n``, and a sequence of class ``k`` takes
exactly ``k`` pieces, which always fit. Classes fill independently, so every task packs on its
own. Documents are cut so that pieces nearly fill their share of a sequence: first into whole
sequences, then the rest at a reciprocal of the capacity where it would waste too much.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendcast.llm.common import bound_batches, numbered, stored

# The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
# Words whose ids a worker remembers; the store is emptied when full.
REMEMBERED = 400_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class ByteTokenizer:
    """Token ids of a byte-level BPE vocabulary, as packed little-endian 32-bit numbers.

    Token borders always fall before a single space, so words are encoded one by one and
    remembered. Texts with two white-space characters in a row go through the encoder whole.
    """

    def __init__(self, vocabulary: str):
        import tiktoken

        model = json.loads(vocabulary)
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._special = list(special)
        self._spaces = re.compile(r"\s\s")
        self._words: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        if not text:
            return b""
        if self._spaces.search(text) or any(s in text for s in self._special):
            return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        first, *rest = text.split(" ")
        known, out = self._words, [self._encode(first)]
        for word in rest:
            found = known.get(word)
            if found is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                found = known[word] = self._encode(" " + word)
            out.append(found)
        return b"".join(out)

    def _encode(self, text: str) -> bytes:
        return b"".join(i.to_bytes(4, "little") for i in self._encoding.encode_ordinary(text))


def cut_lengths(tokens: int, capacity: int, slack: float) -> list[int]:
    """Piece lengths of a document: whole sequences, then pieces that fill their share but for ``slack``."""
    pieces, rest = [capacity] * (tokens // capacity), tokens % capacity
    while rest:
        share = capacity // (capacity // rest)
        piece = rest if rest >= (1 - slack) * share else capacity // (capacity // rest + 1)
        pieces.append(piece)
        rest -= piece
    return pieces


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, slack: float) -> DataFrame:
    """Pieces of every document: ``doc_id, start, length, ids_crc32, doc_tokens``."""
    bound_batches(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = ByteTokenizer(vocabulary.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids, start = tokenizer.ids(text) + end, 0
                for length in cut_lengths(len(ids) // 4, capacity, slack):
                    rows.append((doc_id, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), len(ids) // 4))
                    start += length
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cut, PIECES)


def _fit_leftovers(capacity: int):
    """First fit, longest first, for the few pieces that no full sequence of their class took."""
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start", "_rank"], ascending=[False, True, True, True])
        room, chosen = [], []
        for length in rows["length"]:
            at = next((i for i, free in enumerate(room) if free >= length), len(room))
            if at == len(room):
                room.append(capacity)
            room[at] -= length
            chosen.append(at)
        return rows.assign(sequence_id=chosen, _rank=range(len(rows)))
    return fit


def packed(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048, end_id: int = 1,
           slack: float = 0.03) -> DataFrame:
    """Where each piece of each document lies: the columns of ``tokenised_pieces``, ``sequence_id`` and ``offset``.

    A document is its token ids and ``end_id``; a null text counts as empty, so it is one
    token. Each id lies in exactly one piece. ``offset`` is the piece's place in its sequence,
    without gaps. The last, partly filled sequence of each class is broken up, and its pieces
    are packed together; there are fewer of them than ``capacity`` times the logarithm of
    ``capacity``, whatever the number of documents. Rows that repeat an id are packed each.
    ``tokenizer_file`` defaults to the byte-level vocabulary in the folder TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = stored(tokenised_pieces(docs, tokenizer_file, capacity, end_id, slack), "packing-pieces")
    pieces = pieces.withColumn("_class", F.floor(F.lit(capacity) / F.col("length")))
    ranked = stored(numbered(pieces, ["_class"], ["doc_id", "start", "ids_crc32"], "_rank"), "packing-ranks")
    full = F.broadcast(ranked.groupBy("_class").agg(  # at most twice the root of the capacity rows
        (F.floor(F.count(F.lit(1)) / F.col("_class")) * F.col("_class")).alias("_full")))
    ranked = ranked.join(full, "_class")
    columns = [*pieces.columns[:-1], "sequence_id", "_rank"]
    filled = ranked.where("_rank < _full").withColumn(
        "sequence_id", F.shiftleft(F.col("_class"), 40) + F.floor(F.col("_rank") / F.col("_class"))).select(columns)
    left = ranked.where("_rank >= _full").select(*pieces.columns[:-1], "_rank").groupBy(F.lit("all")).applyInPandas(
        _fit_leftovers(capacity), PIECES + ", _rank long, sequence_id long").select(columns)
    before = Window.partitionBy("sequence_id").orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1)
    return filled.unionByName(left).withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("_rank")
