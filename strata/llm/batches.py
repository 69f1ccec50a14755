"""Arrow batches of texts as UTF-8 bytes.

``bytes.lower`` and ``bytes.split`` touch ASCII only: A-Z becomes a-z, and
words end at the space, tab, newline, vertical tab, form feed and carriage
return.  Working on bytes therefore gives the same words on every machine.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Runs of ASCII digits and letters and of any character beyond ASCII.
TERMS = re.compile(rb"[0-9a-z\x80-\xff]+")


def raw_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null reads as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [b"" if t is None else t for t in column.cast(kind).to_pylist()]


def words(text: bytes) -> list[bytes]:
    """Lower-cased words between ASCII white space."""
    return text.lower().split()


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, equal on every executor."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a 64-bit finaliser)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice stay near ``most_bytes``."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most_bytes
    ends = [*(np.flatnonzero(np.diff(part)) + 1), len(sizes)] if len(sizes) else []
    start = 0
    for end in ends:
        yield batch.slice(start, end - start)
        start = end
