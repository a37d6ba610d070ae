"""Rolling hashes over the bytes of a text, computed for all positions at once.

``Rolling`` keeps one prefix sum per text, from which the hash of any substring follows
in constant time; equal substrings have equal hashes wherever they stand.
``trigger_positions`` picks the phrase boundaries of a parse: the positions where a short
rolling hash is the smallest within some window. A window's trigger depends on its bytes
alone, so equal windows are cut at the same place, and every window holds a trigger.
"""

from __future__ import annotations

import numpy as np

TRIGGER_BYTES = 16
_SEEDS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# A random number for each byte value.
_CODES = [np.random.default_rng(v + 1).integers(0, 1 << 64, 256, np.uint64) for v in range(len(_SEEDS))]
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _power_tables(length: int, variant: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, grown on demand."""
    known = _powers.get(variant)
    if known is None or len(known[0]) < length:
        size = max(1 << 16, 1 << (length - 1).bit_length())
        base = _SEEDS[variant] | 1
        tables = []
        for factor in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        known = _powers[variant] = (tables[0], tables[1])
    return known


class Rolling:
    """Substring hashes of one byte string; ``variant`` 0 and 1 are independent."""

    def __init__(self, data: np.ndarray, variant: int = 0):
        codes = _CODES[variant]
        self._powers, self._inverse = _power_tables(len(data) + 1, variant)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * self._powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the substrings [start, end)."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length, by start. Their bits are not spread: only
        the upper half depends on every byte of the substring."""
        count = len(self._sums) - length
        return (self._sums[length:] - self._sums[:count]) * self._inverse[:count]


def window_triggers(rolling: Rolling, size: int, window: int) -> np.ndarray:
    """For each start of a ``window``-byte string, the trigger position inside it: the
    last of the positions whose ``TRIGGER_BYTES`` bytes have the smallest hash."""
    reach = window - TRIGGER_BYTES + 1
    hashes = rolling.windows(TRIGGER_BYTES)
    keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | (
        np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64)
    )
    blocks = -(-len(keys) // reach)
    padded = np.full(blocks * reach, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keys)] = keys
    grid = padded.reshape(blocks, reach)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    count = size - window + 1
    smallest = np.minimum(behind[:count], ahead[reach - 1 : reach - 1 + count])
    return (np.uint64(0xFFFFFFFF) - (smallest & np.uint64(0xFFFFFFFF))).astype(np.int64)
