"""Work on distinct words once: a bounded cache, and texts as references to their distinct parts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class RecentValues(dict):
    """Values by key, computed for many keys at once on first use.

    When ``limit`` keys are held they become the older generation, whose values move back on
    their next use and are dropped otherwise. Values of keys with over ``longest`` characters are
    not held, so the memory is bounded in bytes and not only in entries.
    """

    def __init__(self, compute: Callable[[list[str]], list[Any]], limit: int, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest
        self.older: dict[str, Any] = {}

    def of(self, keys: list[str]) -> list[Any]:
        """The values of distinct keys."""
        older = self.older
        missing = [key for key in keys if key not in self and key not in older]
        fresh = dict(zip(missing, self.compute(missing), strict=True)) if missing else {}
        values = [self[key] if key in self else older[key] if key in older else fresh[key] for key in keys]
        for key, value in zip(keys, values, strict=True):
            if len(key) <= self.longest:
                if len(self) >= self.limit:
                    self.older = dict(self)
                    self.clear()
                self[key] = value
        return values


def slices(
    batch: pa.RecordBatch, text: str, most_bytes: int = 6_000_000
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of a batch in slices of at most ``most_bytes`` of text or one row, each with its start."""
    ends = np.cumsum(pc.binary_length(batch[text]).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(batch):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield first, batch.slice(first, last - first)
        first = last


class Parts:
    """The parts of many texts: each distinct one once, and where it occurs."""

    def __init__(self, parts: pa.ListArray):
        coded = parts.flatten().dictionary_encode()
        self.distinct: list[str] = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.places = coded.indices.to_numpy()
        offsets = parts.offsets.to_numpy()
        self.ends = offsets - offsets[0]

    def gathered(self, flat: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of all parts in order, and where those of each text end, from 0.

        ``flat`` holds the values of the distinct parts one after the other, ``sizes`` how many each has.
        """
        counts = sizes[self.places]
        ends = np.append(0, np.cumsum(counts))
        shifts = (np.cumsum(sizes) - sizes)[self.places] - ends[:-1]
        return flat[np.arange(ends[-1]) + np.repeat(shifts, counts)], ends[self.ends]

    def joined(self, values: list[bytes], dtype: type) -> tuple[np.ndarray, np.ndarray]:
        """The same for packed values."""
        sizes = np.array([len(value) for value in values], np.int64) // np.dtype(dtype).itemsize
        return self.gathered(np.frombuffer(b"".join(values), dtype), sizes)

    def sums(self, numbers: np.ndarray) -> np.ndarray:
        """For each text, the sum of its parts' numbers."""
        return np.diff(np.append(0, np.cumsum(numbers[self.places]))[self.ends])
