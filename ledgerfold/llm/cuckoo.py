"""A cuckoo filter (Fan et al., "Cuckoo Filter: Practically Better Than Bloom", 2014) for arrays of 64-bit keys."""

import numpy as np

from ledgerfold.llm.arrays import lengths_to_offsets, mix64

_BUCKET_SLOTS = 4
_FINGERPRINT = np.dtype("<u2")
_EMPTY = 0
_MAX_KICKS = 200


def _fingerprint_and_bucket(
    keys: np.ndarray, n_buckets: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint and primary bucket of each key."""
    hashes = mix64(keys)
    return np.maximum(hashes >> 48, _EMPTY + 1).astype(_FINGERPRINT), hashes.view(
        np.int64
    ) & (n_buckets - 1)


def _alternate_bucket(
    buckets: np.ndarray, fingerprints: np.ndarray, n_buckets: int | np.ndarray
) -> np.ndarray:
    """Return each fingerprint's other candidate bucket, given either of the two."""
    return buckets ^ (mix64(fingerprints).view(np.int64) & (n_buckets - 1))


def _probe_filter(
    keys: np.ndarray,
    slots: np.ndarray,
    offset: int | np.ndarray,
    n_buckets: int | np.ndarray,
) -> np.ndarray:
    """Look up each key in the filter occupying `n_buckets` buckets of `slots`, starting at bucket `offset`."""
    fingerprints, buckets = _fingerprint_and_bucket(keys, n_buckets)
    candidates = np.hstack(
        [
            slots[offset + buckets],
            slots[offset + _alternate_bucket(buckets, fingerprints, n_buckets)],
        ]
    )
    return (candidates == fingerprints[:, None]).any(axis=1)


class CuckooFilter:
    """A filter of 16-bit fingerprints, with no false negatives and a false positive rate of about 1 in 8,000."""

    def __init__(self, slots: bytes = bytes(_BUCKET_SLOTS * _FINGERPRINT.itemsize)):
        self._slots = (
            np.frombuffer(slots, _FINGERPRINT).reshape(-1, _BUCKET_SLOTS).copy()
        )

    @classmethod
    def of(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build the smallest filter with a power-of-two bucket count that fits the given distinct keys."""
        n_buckets = 1 << (len(keys) // _BUCKET_SLOTS).bit_length()
        while not (
            cuckoo_filter := cls(
                bytes(n_buckets * _BUCKET_SLOTS * _FINGERPRINT.itemsize)
            )
        ).insert(keys):
            n_buckets *= 2
        return cuckoo_filter

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    @property
    def load(self) -> float:
        """The load factor: the fraction of slots in use."""
        return np.count_nonzero(self._slots) / self._slots.size

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        return _probe_filter(keys, self._slots, 0, len(self._slots))

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys. Return False on overflow, which loses fingerprints and requires a rebuild from all keys."""
        fingerprints, buckets = _fingerprint_and_bucket(keys, len(self._slots))
        rng = np.random.default_rng(0)
        for kick in range(_MAX_KICKS):
            pending = ~self._replace(buckets, np.zeros_like(fingerprints), fingerprints)
            fingerprints = fingerprints[pending]
            buckets = buckets[pending]
            if not len(fingerprints):
                return True
            if self._slots.all():
                break
            if kick:
                evicting = np.unique(buckets, return_index=True)[1]
                victim_slots = buckets[evicting], rng.integers(
                    _BUCKET_SLOTS, size=len(evicting)
                )
                fingerprints[evicting], self._slots[victim_slots] = (
                    self._slots[victim_slots],
                    fingerprints[evicting],
                )
            buckets = _alternate_bucket(buckets, fingerprints, len(self._slots))
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys. Deleting any other key may remove one with the same fingerprint."""
        fingerprints, buckets = _fingerprint_and_bucket(keys, len(self._slots))
        not_found = ~self._replace(buckets, fingerprints, np.zeros_like(fingerprints))
        fingerprints = fingerprints[not_found]
        buckets = buckets[not_found]
        self._replace(
            _alternate_bucket(buckets, fingerprints, len(self._slots)),
            fingerprints,
            np.zeros_like(fingerprints),
        )

    def _replace(
        self, buckets: np.ndarray, old: np.ndarray, new: np.ndarray
    ) -> np.ndarray:
        """Replace `old` with `new` in one slot of each entry's bucket, and return a mask of successful entries."""
        replaced = np.zeros(len(buckets), bool)
        pending = np.arange(len(buckets))
        while len(pending):
            matches = self._slots[buckets[pending]] == old[pending, None]
            has_match = matches.any(axis=1)
            pending = pending[has_match]
            slots = matches[has_match].argmax(axis=1)
            first_in_bucket = np.unique(buckets[pending], return_index=True)[1]
            selected = pending[first_in_bucket]
            self._slots[buckets[selected], slots[first_in_bucket]] = new[selected]
            replaced[selected] = True
            pending = np.delete(pending, first_in_bucket)
        return replaced


def probe_shards(
    keys: np.ndarray, shard_ids: np.ndarray, filters: bytes, sizes: np.ndarray
) -> np.ndarray:
    """Probe each key's shard in one pass. `filters` is the concatenated shard filters, with byte lengths `sizes`."""
    slots = np.frombuffer(filters, _FINGERPRINT).reshape(-1, _BUCKET_SLOTS)
    n_buckets = sizes // slots[0].nbytes
    return _probe_filter(
        keys, slots, lengths_to_offsets(n_buckets)[shard_ids], n_buckets[shard_ids]
    )
