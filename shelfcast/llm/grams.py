"""Hashed character n-grams of many texts at once, computed on whole byte arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PIECE_BYTES = 1 << 18
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Piece(NamedTuple):
    """Buckets of a group of texts or parts of texts; entry i has ``buckets[starts[i]:stops[i]]`` of text ``owners[i]``."""

    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    buckets: np.ndarray


def pieces(texts: Iterable[str | None], size: int, bits: int) -> Iterator[Piece]:
    """The n-grams of ``size`` bytes of every text, hashed into ``2 ** bits`` buckets.

    Texts are lower-cased and get a space at either end. Long texts come in
    parts, so memory does not grow with a text. Every text, also an empty or
    null one, has at least one n-gram.
    """
    owners, group, total = [], [], 0
    for i, text in enumerate(texts):
        data = f" {text or ''} ".lower().encode("utf-8", "surrogatepass").ljust(size)
        for at in range(0, len(data) - size + 1, PIECE_BYTES):
            owners.append(i)
            group.append(data[at : at + PIECE_BYTES + size - 1])
            total += len(group[-1])
            if total >= PIECE_BYTES:
                yield _hashed(owners, group, size, bits)
                owners, group, total = [], [], 0
    if group:
        yield _hashed(owners, group, size, bits)


def _hashed(owners: list[int], group: list[bytes], size: int, bits: int) -> Piece:
    data = np.frombuffer(b"".join(group), np.uint8).astype(np.uint64)
    count = len(data) - size + 1
    found = data[:count].copy()
    for k in range(1, size):
        found |= data[k : k + count] << np.uint64(8 * k)
    lengths = np.array([len(g) for g in group])
    ends = np.cumsum(lengths)
    buckets = (found * FACTOR >> np.uint64(64 - bits)).astype(np.int64)
    return Piece(np.array(owners), ends - lengths, ends - size + 1, buckets)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def memberships(texts: Iterable[str | None], size: int, bits: int) -> Iterator[np.ndarray]:
    """Sorted numbers ``index << bits | bucket``, one for each text and distinct bucket; a text's come together."""
    held = np.empty(0, np.int64)
    for piece in pieces(texts, size, bits):
        inside = np.ones(len(piece.buckets) + size - 1, bool)
        for k in range(size - 1):  # n-grams that reach into the next text don't count
            inside[piece.stops + k] = False
        owner = np.repeat(piece.owners, np.diff(piece.starts, append=len(inside)))
        own = distinct(((owner << bits)[: len(piece.buckets)] | piece.buckets)[inside[: len(piece.buckets)]])
        own = distinct(np.concatenate([held, own])) if len(held) else own
        last = np.searchsorted(own, piece.owners[-1] << bits)  # this text may go on in the next piece
        held = own[last:]
        yield own[:last]
    yield held
