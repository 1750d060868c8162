"""Order MinHash fingerprints, which follow edit distance.

MinHash sees which k-mers two texts share, but not their order. Here each of ``SLOTS``
hash functions takes the ``PICKED`` smallest k-mers of a text, keeps them in text order and
hashes them together. Equal k-mers are numbered by occurrence, so repetitions count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlane.llm.words import mix, shingle_hashes, word_hashes

SLOTS, PICKED, WORDS = 64, 2, 2
# Longer words are cut every so many bytes: text without spaces has k-mers too.
LONGEST_WORD = 12
# K-mers hashed at a time.
BLOCK = 1 << 16
DIGITS = 4  # hexadecimal digits of a slot

_RNG = np.random.default_rng(8)
_FLIP = _RNG.integers(0, 2**32, (SLOTS, 1), dtype=np.uint32)
_SPREAD = _RNG.integers(0, 2**32, (SLOTS, 1), dtype=np.uint32) | np.uint32(1)


def _smallest(kmers: np.ndarray) -> np.ndarray:
    """Places of the ``PICKED`` smallest k-mers by each hash function, a block of the text at a time."""
    rows, best, places = np.arange(SLOTS), [], []
    for start in range(0, len(kmers), BLOCK):
        values = (kmers[start : start + BLOCK] ^ _FLIP) * _SPREAD
        for _ in range(min(PICKED, values.shape[1])):
            place = values.argmin(axis=1)
            best.append(values[rows, place])
            places.append(place + start)
            values[rows, place] = 2**32 - 1
    order = np.argsort(np.stack(best, axis=1), axis=1, kind="stable")[:, :PICKED]
    return np.take_along_axis(np.stack(places, axis=1), order, axis=1)


def order_fingerprint(text: str | None) -> str:
    """The fingerprint of a whole text: ``SLOTS`` times ``DIGITS`` hexadecimal digits.

    A text without words has an empty one.
    """
    kmers = shingle_hashes(word_hashes((text or "").encode(), LONGEST_WORD), WORDS)
    if not len(kmers):
        return ""
    order = np.argsort(kmers, kind="stable")
    ordered = kmers[order]
    place = np.arange(len(kmers))
    first = np.maximum.accumulate(np.where(np.r_[True, ordered[1:] != ordered[:-1]], place, 0))
    numbered = np.empty_like(kmers)
    numbered[order] = mix(ordered + (place - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    picked = _smallest((numbered >> np.uint64(32)).astype(np.uint32))
    slots = np.zeros(SLOTS, np.uint64)
    for column in np.sort(picked, axis=1).T:
        slots = mix(slots * np.uint64(31) + numbered[column])
    return (slots >> np.uint64(48)).astype(">u2").tobytes().hex()


def order_fingerprints(documents: DataFrame, texts: dict[str, str], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``documents`` and a fingerprint of each column of ``texts``,
    which maps a text column to the new column's name. Null texts count as empty, and equal texts
    have equal fingerprints; repeated rows are kept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = lru_cache(maxsize=4)(order_fingerprint)  # neighbours may share a text
            prints = [pa.array(column, pa.string()) for column in zip(*(
                [known(t.as_py()) for t in row] for row in zip(*(batch[c] for c in texts))))] or [
                pa.array([], pa.string())] * len(texts)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), *prints],
                                             [*keep, *texts.values()])

    schema = documents.select(*keep, *(F.lit("").alias(n) for n in texts.values())).schema
    return documents.select(*keep, *texts).mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """How alike two texts are by their fingerprints, 0 to 1; two empty ones are alike.

    A slot is equal when all its ``PICKED`` k-mers are shared, in the same order. The root of
    the share of equal slots thus estimates the share of k-mers that the texts have in common.
    """
    equal = F.size(F.filter(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: F.substr(
        a, i * DIGITS + 1, F.lit(DIGITS)) == F.substr(b, i * DIGITS + 1, F.lit(DIGITS))))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(F.pow(equal / SLOTS, 1 / PICKED))
