"""Column expressions that compute shingle sets and MinHash signatures from ``text``."""

import hashlib
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from seqferry.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    map_text_batches,
    splitmix64,
    rolling_hashes,
)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH. Two texts are similar if the Jaccard similarity of their word shingles is at least ``percent``.

    With the default banding, the false negative rate (no band in common) is 5 in a million for a pair at the
    threshold, and 5 in a hundred million at a similarity of 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    n_bands: int = 32
    band_rows: int = 4
    seed: int = 0

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_rows

    @property
    def min_agreement(self) -> int:
        """Minimum matching signature positions for a similar pair: five standard deviations below the expected count."""
        threshold = self.percent / 100
        return math.floor(
            self.n_hashes * threshold
            - 5 * math.sqrt(self.n_hashes * threshold * (1 - threshold))
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text shorter than a shingle forms a single shingle."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        word_hashes, shingle_sets = words.hashes(), []
        shingle_hashes = rolling_hashes(word_hashes, self.shingle_words)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < self.shingle_words:
                shingle_sets.append(rolling_hashes(word_hashes[start:end], end - start))
            else:
                sorted_hashes = np.sort(
                    shingle_hashes[start : end - self.shingle_words + 1]
                )
                shingle_sets.append(
                    sorted_hashes[
                        np.concatenate(
                            [[True], sorted_hashes[1:] != sorted_hashes[:-1]]
                        )
                    ]
                )
        return shingle_sets

    def _minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the minimum of each set under each multiply-add-shift hash function (a strongly universal family)."""
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets], np.int64)
        min_hashes = np.zeros((len(shingle_sets), self.n_hashes), np.uint64)
        if sizes.any():
            keys = np.concatenate(shingle_sets) >> 32
            offsets = sizes_to_offsets(sizes)[:-1][sizes > 0]
            hashed_keys = np.empty_like(keys)
            minima_per_hash = []
            for multiplier, addend in np.random.default_rng(self.seed).integers(
                2**64, size=(self.n_hashes, 2), dtype="u8"
            ):
                np.add(
                    np.multiply(keys, multiplier, out=hashed_keys),
                    addend,
                    out=hashed_keys,
                )
                minima_per_hash.append(np.minimum.reduceat(hashed_keys, offsets))
            min_hashes[sizes > 0] = np.stack(minima_per_hash, axis=1) >> 32
        return min_hashes

    def _sketches(self, texts: pa.Array) -> pa.Array:
        shingle_sets = self._sets(texts)
        min_hashes = self._minima(shingle_sets)
        band_hashes = np.arange(self.n_bands, dtype=np.uint64)
        for row in range(self.band_rows):
            band_hashes = splitmix64(band_hashes) + min_hashes[:, row :: self.band_rows]
        fields = {
            "size": pa.array(
                [len(shingle_set) for shingle_set in shingle_sets], pa.int64()
            ),
            "digest": pa.array(
                [
                    hashlib.blake2b(shingle_set, digest_size=16).digest()
                    for shingle_set in shingle_sets
                ],
                pa.binary(),
            ),
            "signature": _to_list_array(min_hashes.astype(np.int8)),
            "bands": _to_list_array(band_hashes.view(np.int64)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _shingles(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingle_set.view(np.int64) for shingle_set in self._sets(texts)],
            pa.list_(pa.int64()),
        )

    def sketch(self) -> Column:
        """Return the shingle set's ``size``, ``digest``, ``signature`` (one byte per min-hash) and hashed LSH ``bands``."""
        return map_text_batches(
            self._sketches,
            "struct<size: bigint, digest: binary, signature: array<tinyint>, bands: array<bigint>>",
        )

    def shingles(self) -> Column:
        """Return the full shingle set as an array of 64-bit hashes."""
        return map_text_batches(self._shingles, "array<bigint>")
