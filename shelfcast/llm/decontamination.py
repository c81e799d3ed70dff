"""Passages of a benchmark that leaked into training documents, found with spaced seeds.

A seed is a fixed mask over neighbouring words: the hash covers the words that
the mask selects and ignores the others, so passages still meet when some
words were replaced. Hashes of the documents are joined with those of the
benchmark. Around every hit the two texts are then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import words
from shelfcast.llm.shared import cut, in_batches

#: Words that take part in a hash (1) and words that may differ (0). Wherever a quarter of
#: 8 to ``LEAST_WORDS`` words was replaced, at least one mask selects only words that stayed.
MASKS = ("11111", "111011", "101111", "11001011", "11110001", "10100111", "11010101")
#: A leak is a stretch of so many words, or the whole item where it is shorter, of which this share is equal.
LEAST_WORDS = 13
LEAST_EQUAL = 0.75
#: Items of fewer words are too short to tell from chance.
LEAST_ITEM = 8
#: Size of the bitmap that tells documents' hashes that may occur in the benchmark from all others.
BITMAP_BITS = 26
BLOCK_BITS = 15
OFFSETS = [[i for i, bit in enumerate(mask) if bit == "1"] for mask in MASKS]
SPAN = max(map(len, MASKS))


def _seeds(hashes: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each mask the seed hashes, the position of each one's first word, and which lie within one text."""
    stops = np.repeat(firsts[1:], np.diff(firsts))
    for i, offsets in enumerate(OFFSETS):
        found = words.sequence_hashes(hashes, offsets) + np.uint64(i)
        at = np.arange(len(found))
        yield found, at, at + offsets[-1] < stops[: len(found)]


def _benchmark_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in words.groups(batch["text"]):
            hashes, firsts = words.word_hashes(texts)
            ample = np.repeat(np.diff(firsts) >= LEAST_ITEM, np.diff(firsts))
            for seed, at, inside in _seeds(hashes, firsts):
                inside &= ample[at]
                at = at[inside]
                text = np.searchsorted(firsts, at, "right") - 1
                yield pd.DataFrame({"seed": seed[inside].view(np.int64), "item_id": batch["item_id"].to_numpy()[first + text],
                                    "item_at": at - firsts[text]})


def _item_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in words.groups(batch["text"]):
            hashes, firsts = words.word_hashes(texts)
            yield pd.DataFrame({"item_id": batch["item_id"].to_numpy()[first : first + len(texts)],
                                "item_words": [hashes[a:b].tobytes() for a, b in zip(firsts[:-1], firsts[1:])]})


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """One bit for each value that the top bits of a seed take in the benchmark: 8 MB, however large that is."""
    top = F.shiftrightunsigned("seed", 64 - BITMAP_BITS)
    blocks = (seeds.groupBy(F.shiftright(top, BLOCK_BITS).alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(top + 1)).alias("bits")))
    bits = np.zeros((1 << (BITMAP_BITS - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), np.uint8)
    for row in blocks.toLocalIterator():
        bits[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, doc_start, item_start, n_words, n_equal``: one row for each benchmark passage in a document.

    Words are separated by white space and compare with A-Z lower-cased;
    positions and lengths count words. A passage is a stretch of at least
    ``LEAST_WORDS`` words in which three of four or more words are equal, place
    by place; items with fewer words must occur from end to end, as equal as
    that. Items of under eight words are too short to tell from chance and have
    no leaks, nor have null and empty texts. Other columns are ignored.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null")
    seeds = cut(items.mapInPandas(_benchmark_seeds, "seed bigint, item_id bigint, item_at bigint"))
    shared = docs.sparkSession.sparkContext.broadcast(_bitmap(seeds))

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Parts of documents around seeds that the benchmark may hold, with their words and those seeds."""
        for batch in batches:
            for first, texts in words.groups(batch["text"]):
                hashes, firsts = words.word_hashes(texts)
                at, seed = _known_seeds(hashes, firsts, shared.value)
                if not len(at):
                    continue
                text = np.searchsorted(firsts, at, "right") - 1
                start = np.maximum(at - LEAST_WORDS, firsts[text])
                stop = np.minimum(at + SPAN + LEAST_WORDS, firsts[text + 1])
                new = np.flatnonzero(np.append(True, (start[1:] >= stop[:-1]) | (text[1:] != text[:-1])))
                last = np.append(new[1:], len(at)) - 1
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].to_numpy()[first + text[new]],
                    "first": start[new] - firsts[text[new]],
                    "doc_words": [hashes[a:b].tobytes() for a, b in zip(start[new], stop[last])],
                    "seeds": [seed[a : b + 1] for a, b in zip(new, last)],
                    "places": [at[a : b + 1] - firsts[text[a]] for a, b in zip(new, last)]})

    found = cut(in_batches(docs).select("doc_id", "text").mapInPandas(
        stretches, "doc_id bigint, first bigint, doc_words binary, seeds array<bigint>, places array<bigint>")
        .withColumn("stretch", F.monotonically_increasing_id()))
    aligned = (found.select("stretch", F.explode(F.arrays_zip("seeds", "places")).alias("s"))
               .select("stretch", F.col("s.seeds").alias("seed"), F.col("s.places").alias("place"))
               .join(seeds, "seed").select("stretch", "item_id", (F.col("item_at") - F.col("place")).alias("shift")).distinct())
    texts = items.mapInPandas(_item_words, "item_id bigint, item_words binary")
    return (found.drop("seeds", "places").join(aligned, "stretch").join(texts, "item_id")
            .select("doc_id", "first", "doc_words", "item_id", "shift", "item_words")
            .mapInPandas(_passages, "doc_id bigint, item_id bigint, doc_start bigint, item_start bigint, "
                                    "n_words bigint, n_equal bigint"))


def _known_seeds(hashes: np.ndarray, firsts: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the seeds that the bitmap holds, by position."""
    places, seeds = [], []
    for seed, at, inside in _seeds(hashes, firsts):
        top = (seed >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
        hit = np.flatnonzero((bits[top >> 3] >> (top & 7).astype(np.uint8)) & 1)
        hit = hit[inside[hit]]
        places.append(at[hit])
        seeds.append(seed[hit].view(np.int64))
    order = np.argsort(np.concatenate(places), kind="stable")
    return np.concatenate(places)[order], np.concatenate(seeds)[order]


def _passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The stretches of each alignment where enough words are equal, place by place."""
    for batch in batches:
        rows = []
        for r in batch.itertuples(index=False):
            document, item = np.frombuffer(r.doc_words, np.uint64), np.frombuffer(r.item_words, np.uint64)
            low = max(r.first, -r.shift)  # first and last place in the document that both texts have
            equal = (document[low - r.first : len(item) - r.shift - r.first]
                     == item[low + r.shift : r.first + len(document) + r.shift])
            size = min(LEAST_WORDS, len(item))
            sums = np.cumsum(np.append(0, equal))
            good = np.flatnonzero(sums[size:] - sums[:-size] >= LEAST_EQUAL * size)
            for run in np.split(good, np.flatnonzero(np.diff(good) > size) + 1) if len(good) else ():
                same = run[0] + np.flatnonzero(equal[run[0] : run[-1] + size])  # a passage begins and ends with equal words
                rows.append((r.doc_id, r.item_id, low + same[0], low + r.shift + same[0], same[-1] - same[0] + 1, len(same)))
        yield pd.DataFrame(rows, columns=["doc_id", "item_id", "doc_start", "item_start", "n_words", "n_equal"], dtype="int64")
