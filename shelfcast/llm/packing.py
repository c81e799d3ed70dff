"""Packing of tokenized documents into training sequences by harmonic classes.

Pieces of more than a (k+1)-th and at most a k-th of the capacity belong to
class k, whose sequences take k pieces each. Documents may be cut, so the rest
of a document that would leave much of its place unused gives up a piece that
fills a place of the next class exactly. Every worker fills its own sequences;
what its unfinished ones hold is joined and cut to powers of two at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.shared import in_batches
from shelfcast.llm.tokens import WordTokenizer

CAPACITY = 4096
#: Id that ends every document.
END_ID = 2
#: A piece may leave this share of its place unused before it is cut.
WASTE = 1 / 64
SCHEMA = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence bigint, offset bigint"


class Part(NamedTuple):
    """Tokens of one document, from its token ``start`` on."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


def classes(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Cut a length into pieces that fill their places well: the class and length of each."""
    while length > 0:
        fit = max(1, capacity // length)
        place = capacity // fit
        if length > place:
            piece = place
        else:
            piece = length if place - length <= WASTE * length else capacity // (fit + 1)
        yield capacity // piece, piece
        length -= piece


class Packer:
    """Sequences that one worker has open: one for each class."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open: dict[int, list[Part]] = {}
        self.closed = 0

    def add(self, document: Part) -> Iterator[tuple]:
        at = 0
        for k, length in classes(len(document.ids), self.capacity):
            own = self.open.setdefault(k, [])
            own.append(document._replace(start=at, ids=document.ids[at : at + length]))
            at += length
            if len(own) == k:
                yield from self.close(self.open.pop(k))

    def close(self, parts: list[Part]) -> Iterator[tuple]:
        offset = 0
        for p in parts:
            yield p.doc_id, p.start, p.ids.tobytes(), p.doc_tokens, self.closed, offset
            offset += len(p.ids)
        self.closed += 1

    def finish(self) -> Iterator[tuple]:
        """Fill sequences with what unfinished ones hold; the last of it goes to shorter ones, each a power of two."""
        rest = [p for k in sorted(self.open) for p in self.open[k]]
        left = sum(len(p.ids) for p in rest)
        while left:
            room = size = min(self.capacity, 1 << (left.bit_length() - 1))
            parts = []
            while room:
                p = rest.pop(0)
                parts.append(p._replace(ids=p.ids[:room]))
                if len(p.ids) > room:
                    rest.insert(0, p._replace(start=p.start + room, ids=p.ids[room:]))
                room -= len(parts[-1].ids)
            yield from self.close(parts)
            left -= size


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, start, ids, doc_tokens, sequence_id, offset``: one row for each piece of a document.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers; ``start`` counts the document's tokens before it and
    ``doc_tokens`` all of them, the closing id included. Pieces of a
    ``sequence_id`` follow each other from ``offset`` 0 without a gap. Null and
    empty texts consist of the closing id alone. Rows that share a ``doc_id``
    are documents of their own. Other columns are ignored.

    ``tokenizer`` is the path of a tokenizer file that every worker can open.
    """
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer, tokens = Packer(capacity), WordTokenizer(tokenizer)
        columns = ["doc_id", "start", "ids", "doc_tokens", "sequence", "offset"]
        rows, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(tokens.ids(text or ""), np.uint32(END_ID))
                rows += packer.add(Part(doc_id, 0, ids, len(ids)))
                size += len(ids)
                if size >= 1 << 20:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
        yield pd.DataFrame(rows + list(packer.finish()), columns=columns)

    pieces = in_batches(docs).select("doc_id", "text").mapInPandas(packed, SCHEMA)
    # A worker's own number in the high bits keeps sequences of different workers apart.
    return pieces.select("doc_id", "start", "ids", "doc_tokens",
                         (F.shiftleft(F.spark_partition_id().cast("bigint"), 40) + F.col("sequence")).alias("sequence_id"), "offset")
