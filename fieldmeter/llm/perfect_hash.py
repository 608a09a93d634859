"""Minimal perfect hashing of byte strings with the hash-and-displace algorithm (Belazzougui et al., 2009)."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldmeter.llm.arrays import HASH_MULTIPLIER, lengths_to_offsets, xxh64

_LOW_64_BITS = (1 << 64) - 1


class PerfectHash:
    """Maps ``n`` distinct keys one-to-one onto slots 0 to ``n - 1``, with a single probe per lookup.

    Keys are hashed into buckets. Each bucket stores a displacement that maps its keys to free
    slots. A single-key bucket stores the slot directly, encoded as a negative number.
    """

    def __init__(self, keys: pa.BinaryArray) -> None:
        if not 0 < len(keys) == len(keys.unique()):
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        self._size = len(keys)
        self._seed = next(
            seed for seed in count() if len(np.unique(xxh64(keys, seed))) == self._size
        )
        self._displacements = self._displace(xxh64(keys, self._seed))
        self._keys, self._key_in_slot = keys, np.argsort(self.slots(keys)).astype(
            np.int32
        )

    def slots(self, strings: pa.BinaryArray) -> np.ndarray:
        """Return the slot of each string. Strings outside the key set map to an arbitrary key's slot."""
        hashes = xxh64(strings, self._seed)
        displacements = self._displacements[hashes % self._size]
        displaced_slots = (
            (hashes ^ displacements.astype(np.uint64)) * HASH_MULTIPLIER >> 32
        ) % self._size
        return np.where(
            displacements < 0, ~displacements, displaced_slots.astype(np.int32)
        )

    def find(self, strings: pa.BinaryArray) -> np.ndarray:
        """Return each string's index in the original key array, or -1 if it is not a key."""
        indices = self._key_in_slot[self.slots(strings)]
        return np.where(
            pc.equal(self._keys.take(indices), strings).to_numpy(zero_copy_only=False),
            indices,
            -1,
        )

    def _displace(self, hashes: np.ndarray) -> np.ndarray:
        buckets = (hashes % self._size).astype(np.int64)
        bucket_sizes = np.bincount(buckets, minlength=self._size)
        grouped_hashes = hashes[np.argsort(buckets)].tolist()
        offsets = lengths_to_offsets(bucket_sizes).tolist()
        displacements, occupied, multiplier = (
            np.zeros(self._size, np.int32),
            set(),
            int(HASH_MULTIPLIER),
        )
        for bucket in np.argsort(-bucket_sizes, kind="stable")[
            : np.count_nonzero(bucket_sizes > 1)
        ].tolist():
            bucket_hashes = grouped_hashes[offsets[bucket] : offsets[bucket + 1]]
            for displacement in count():
                slots = {
                    (((value ^ displacement) * multiplier & _LOW_64_BITS) >> 32)
                    % self._size
                    for value in bucket_hashes
                }
                if len(slots) == len(bucket_hashes) and occupied.isdisjoint(slots):
                    displacements[bucket] = displacement
                    occupied |= slots
                    break
        displacements[bucket_sizes == 1] = [
            ~slot for slot in range(self._size) if slot not in occupied
        ]
        return displacements
