"""Short fingerprints of documents whose likeness can be told without the texts.

The overlapping byte triplets of a text are hashed into 256 buckets. The fingerprint holds a byte for
the text's length on a logarithmic scale, a byte for the ratios between the quartiles of the bucket
counts, and for each bucket the quarter that its count lies in, as 132 hexadecimal digits in all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.shingles import blocks, text_bytes

BUCKETS = 256
#: Difference from which two fingerprints count as wholly unlike: that of unrelated random counts.
LARGEST_DIFFERENCE = 320


def _quarters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The quarter of each bucket's count, and the quartiles, for each text."""
    wide = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.uint32)
    triplets = wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)
    hashed = ((triplets + np.uint32(1)) * np.uint32(2654435769) >> np.uint32(24)).astype(np.uint8)
    counts = np.zeros((len(offsets) - 1, BUCKETS), np.int64)
    for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        if end - start > 2:
            counts[row] = np.bincount(hashed[start : end - 2], minlength=BUCKETS)
    quartiles = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    return (counts[:, None, :] > quartiles[:, :, None]).sum(axis=1).astype(np.uint8), quartiles


@F.arrow_udf(T.StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The fingerprint of each whole text; a null text counts as empty, and equal texts have equal ones."""
    found = []
    data, offsets = text_bytes(text)
    for first, last in blocks(offsets):
        own = offsets[first : last + 1]
        quarters, quartiles = _quarters(data[own[0] : own[-1]], own - own[0])
        packed = quarters[:, 0::4] | quarters[:, 1::4] << 2 | quarters[:, 2::4] << 4 | quarters[:, 3::4] << 6
        length = np.minimum(255, np.round(8 * np.log2(1 + np.diff(own)))).astype(np.uint8)
        ratios = (15 * quartiles[:, :2] // np.maximum(1, quartiles[:, 2:])).astype(np.uint8)
        rows = np.column_stack([length, ratios[:, 0] | ratios[:, 1] << 4, packed])
        found += [row.tobytes().hex() for row in rows]
    return pa.array(found, pa.string())


def _bytes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(column.to_pylist())), np.uint8).reshape(len(column), -1)


@F.arrow_udf(T.DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """How alike two fingerprints are, from 0 to 1, where 1 is equal; null if either is null."""
    known = np.flatnonzero((left.is_valid().to_numpy(False)) & (right.is_valid().to_numpy(False)))
    out = np.zeros(len(left))
    if len(known):
        a, b = _bytes(left.take(pa.array(known))).astype(np.int64), _bytes(right.take(pa.array(known))).astype(np.int64)
        # Lengths within a factor of two differ by at most 8 steps, which alone says little.
        apart = np.maximum(0, np.abs(a[:, 0] - b[:, 0]) - 8)
        for shift in (0, 4):
            apart += np.abs((a[:, 1] >> shift & 15) - (b[:, 1] >> shift & 15))
        for shift in (0, 2, 4, 6):
            apart += np.abs((a[:, 2:] >> shift & 3) - (b[:, 2:] >> shift & 3)).sum(axis=1)
        out[known] = 1 - np.minimum(apart, LARGEST_DIFFERENCE) / LARGEST_DIFFERENCE
    mask = np.ones(len(left), bool)
    mask[known] = False
    return pa.array(out, mask=mask)
