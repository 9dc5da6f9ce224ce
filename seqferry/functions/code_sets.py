"""A hash set of k-mer codes with vectorized membership tests.

This lookup is the innermost loop of the target filter. Each code hashes to one slot; colliding codes move to a
smaller table with a different hash, recursively, so most lookups need a single memory access.
"""

import numpy as np

# One hash table per level, stored as (multiplier, slots).
CodeSet = list[tuple[np.uint64, np.ndarray]]

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_EMPTY, _CROWDED = -2, -3


def _hash_to_slot(
    codes: np.ndarray, multiplier: np.uint64, slots: np.ndarray
) -> np.ndarray:
    return (
        codes.view(np.uint64) * multiplier >> np.uint64(65 - len(slots).bit_length())
    ).view(np.int64)


def build_code_set(codes: np.ndarray) -> CodeSet:
    """Build a hash set from the given codes, which must be non-negative."""
    levels = []
    while len(codes):
        multiplier = np.uint64(pow(_HASH_MULTIPLIER, len(levels) + 1, 2**64))
        slots = np.full(2 << len(codes).bit_length(), _EMPTY, np.int64)
        slot_indices = _hash_to_slot(codes, multiplier, slots)
        slots[slot_indices] = codes
        slots[slot_indices[slots[slot_indices] != codes]] = _CROWDED
        levels.append((multiplier, slots))
        codes = codes[slots[slot_indices] == _CROWDED]
    return levels


def is_in_code_set(codes: np.ndarray, code_set: CodeSet) -> np.ndarray:
    if not code_set or not len(codes):
        return np.zeros(len(codes), bool)
    multiplier, slots = code_set[0]
    slot_values = slots.take(_hash_to_slot(codes, multiplier, slots))
    found = slot_values == codes
    collision_indices = np.flatnonzero(slot_values == _CROWDED)
    found[collision_indices] = is_in_code_set(codes[collision_indices], code_set[1:])
    return found


def hash_codes(codes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Return a well-mixed 64-bit hash of each code. Different seeds give independent hashes."""
    hashes = (codes.view(np.uint64) + np.uint64(seed + 1)) * np.uint64(
        pow(_HASH_MULTIPLIER, seed + 1, 2**64)
    )
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(_HASH_MULTIPLIER)
    return hashes ^ hashes >> np.uint64(32)
