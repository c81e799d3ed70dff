"""Word and shingle hashes of many texts at once, computed on whole byte arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
GROUP_BYTES = 1 << 21


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def groups(texts: Iterable[str | None], limit: int = GROUP_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8, in groups of about ``limit`` bytes, each with the index of its first text."""
    first, size, group = 0, 0, []
    for i, text in enumerate(texts):
        group.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(group[-1])
        if size >= limit:
            yield first, group
            first, size, group = i + 1, 0, []
    if group:
        yield first, group


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each text the index of its first word, with the number of words at the end.

    Words are runs of bytes other than space and the control characters 9 to 13,
    with A-Z lower-cased; no other letter changes.
    """
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    starts, stops = edges[::2], edges[1::2]
    lower = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    # A polynomial over the bytes, summed up to each position; the difference of
    # two sums, moved back to position 0, depends on the word alone.
    powers = np.full(len(data), BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.add.accumulate((lower.astype(np.uint64) + np.uint64(1)) * powers)
    back = np.full(len(data), BASE_INVERSE, np.uint64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    hashes = mixed((sums[stops - 1] - sums[starts - 1]) * back[starts] + (stops - starts).astype(np.uint64))
    bounds = np.cumsum([1] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, bounds)


def sequence_hashes(words: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """For each position, the hash of the words at these offsets from it; only positions that have them all."""
    offsets = list(offsets)
    n = max(0, len(words) - max(offsets))
    # Factors without a pattern: evenly spaced ones would give some sequences of repeated words equal sums.
    factors = mixed(np.arange(1, len(offsets) + 1, dtype=np.uint64)) | np.uint64(1)
    total = np.zeros(n, np.uint64)
    for k, offset in enumerate(offsets):
        total += words[offset : offset + n] * factors[k]
    return mixed(total)


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has its whole sequence as the only member; one without words has none.
    """
    words, firsts = word_hashes(texts)
    shingles = sequence_hashes(words, range(size))
    found = []
    for first, stop in zip(firsts[:-1], firsts[1:]):
        if stop - first >= size:
            own = np.sort(shingles[first : stop - size + 1])
            found.append(own[np.append(True, own[1:] != own[:-1])])
        elif stop > first:
            found.append(sequence_hashes(words[first:stop], range(stop - first)))
        else:
            found.append(np.empty(0, np.uint64))
    return found
