"""The words of a batch of texts and their hashes, as NumPy arrays, for use inside tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

# The arrays made from a piece of text take some thirty times its size, so batches are worked off in pieces.
PIECE_BYTES = 1 << 20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers in which each bit depends on all others: the finaliser of SplitMix64."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs with these sizes starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run of whole numbers; runs may be empty."""
    return np.diff(sizes_to_offsets(values)[bounds])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and size, one after another."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def covered(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Which of ``length`` positions lie in a window of ``width`` that begins at one of the starts."""
    opened = np.bincount(np.maximum(starts, 0), minlength=length)[:length]
    closed = np.bincount(starts + width, minlength=length)[:length]
    return np.cumsum(opened - closed) > 0


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` values from each position on, for as many positions as have that many."""
    n_windows = max(len(hashes) - width + 1, 0)
    rolled = hashes[:n_windows].copy()
    for step in range(1, width):
        rolled *= _GOLDEN_RATIO
        rolled += hashes[step : step + n_windows]
    return splitmix64(rolled)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the bounds of each text in them. Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TokenizedTexts:
    """The words of some texts, numbered through. Those of text ``i`` are ``bounds[i]`` up to ``bounds[i + 1]``."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = to_utf8_buffer(texts)
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        padded = np.pad(self.in_word, 1)
        before, after = padded[:-1], padded[1:]
        opens, closes = after & ~before, before & ~after
        opens[self.offsets], closes[self.offsets] = (
            after[self.offsets],
            before[self.offsets],
        )
        self.starts = np.flatnonzero(opens)
        self.lengths = np.flatnonzero(closes) - self.starts
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """The words at which ``width`` consecutive words of one text begin."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def count_bytes(self, chosen: np.ndarray) -> np.ndarray:
        """How many of each text's bytes a mask over ``data`` has chosen."""
        return np.diff(np.searchsorted(np.flatnonzero(chosen), self.offsets))

    def strings(self) -> pa.Array:
        offsets = pa.py_buffer(sizes_to_offsets(self.lengths))
        data = pa.py_buffer(self.data[self.in_word])
        return pa.LargeStringArray.from_buffers(len(self), offsets, data)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken over all its bytes, eight at a time."""
        eights = np.ndarray(
            len(self.data) + 1, "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )

        def hash_eights(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            content = eights[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return splitmix64(splitmix64(content) + remaining.astype(np.uint64))

        hashes = hash_eights(self.starts, self.lengths)
        long = np.flatnonzero(self.lengths > 8)
        n_further = (self.lengths[long] - 1) // 8
        word = np.repeat(long, n_further)
        skipped = 8 * concat_ranges(np.ones_like(long), n_further)
        np.add.at(
            hashes,
            word,
            hash_eights(self.starts[word] + skipped, self.lengths[word] - skipped),
        )
        return hashes


def pieces(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[slice]:
    """Divide a batch into runs of whole texts, each of at most ``piece_bytes`` plus one text."""
    starts = sizes_to_offsets(pc.fill_null(pc.binary_length(texts), 0).to_numpy())[:-1]
    cuts = np.flatnonzero(np.diff(starts // piece_bytes)) + 1
    return (
        slice(first, last) for first, last in pairwise([0, *cuts.tolist(), len(texts)])
    )


def map_text_batches(
    function: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """The column that ``function`` makes of ``text``, which it is given piece by piece with null as empty."""

    def in_pieces(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(pc.fill_null(texts[piece], "")) for piece in pieces(texts)]
        )

    # Marked so that the optimiser does not copy it into each filter and projection that uses its result.
    return arrow_udf(in_pieces, return_type).asNondeterministic()(col("text"))


def word_count() -> Column:
    return map_text_batches(
        lambda texts: pa.array(TokenizedTexts(texts).counts), "bigint"
    )
