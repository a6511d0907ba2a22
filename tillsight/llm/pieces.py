"""Work done once for each distinct piece of text in a task.

Texts repeat their words. A slice's pieces are numbered by Arrow, its distinct ones
are looked up in what the task remembers, and the results are laid out in text order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

#: What a task remembers is bounded; beyond this it starts afresh.
MOST_PIECES = 400_000
#: Longer pieces are rare and not remembered.
LONG_PIECE = 100

LETTER, SIGN, OTHER = 0, 1, 2
#: ASCII letters, all other ASCII, and bytes of all other characters.
KINDS = np.array([OTHER if b >= 128 else LETTER if chr(b).isalpha() else SIGN for b in range(256)], dtype=np.uint8)


def distinct(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The number of each piece among the distinct ones, and these; a piece reaches to the next start."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    coded = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist()


def spread(flat: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the given rows, end to end, and how many each row has."""
    first, size = (np.cumsum(sizes) - sizes)[rows], sizes[rows]
    return flat[np.repeat(first - np.cumsum(size) + size, size) + np.arange(int(size.sum()))], size


class Remembered:
    """Results of ``work``, which takes a list of pieces and gives one result for each."""

    def __init__(self, work: Callable[[list[bytes]], list]):
        self.work, self.known = work, {}

    def __call__(self, pieces: list[bytes]) -> list:
        if len(self.known) > MOST_PIECES:
            self.known = {}
        new = [p for p in pieces if p not in self.known]
        self.known.update(zip(new, self.work(new), strict=True))
        out = [self.known[p] for p in pieces]
        for p in [p for p in new if len(p) > LONG_PIECE]:
            del self.known[p]
        return out
