"""Whole texts as arrays of word numbers, computed per Arrow batch.

Text work in tasks treats a batch of documents at once: the texts are split
into words, equal words are numbered once, and everything that depends only
on the word (its token ids, its hash) is computed per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``max_bytes`` in each, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        parts = np.cumsum(sizes.astype(np.int64)) // max_bytes
        edges = np.flatnonzero(np.diff(parts)) + 1
        for start, stop in zip([0, *edges], [*edges, batch.num_rows]):
            if stop > start:
                yield batch.slice(start, stop - start)


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the word number of every occurrence, and the bounds of each text.

    Words are the longest runs without ASCII white space.  Text ``i`` holds
    occurrences ``bounds[i]`` to ``bounds[i + 1]``.  A null text has no words.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, ends = split.flatten(), np.asarray(split.offsets, dtype=np.int64)
    ends = ends - ends[0]
    coded = flat.dictionary_encode()
    numbers = np.asarray(coded.indices)
    blank = pc.index(coded.dictionary, "").as_py()
    if blank >= 0:  # white space at either end of a text leaves an empty word
        kept = numbers != blank
        ends = np.concatenate([[0], np.cumsum(kept)])[ends]
        numbers = numbers[kept] - (numbers[kept] > blank)
        return coded.dictionary.filter(pc.not_equal(coded.dictionary, "")), numbers, ends
    return coded.dictionary, numbers, ends


def gather(starts: np.ndarray, lengths: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Positions of all elements of ragged ``rows``, given each row's start and length."""
    n = lengths[rows].astype(np.int64)
    shift = starts[rows].astype(np.int64) - (np.cumsum(n) - n)
    return np.repeat(shift, n) + np.arange(n.sum())
