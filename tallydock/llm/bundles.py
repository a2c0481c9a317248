"""Shuffle token-level data as bundles of compressed arrays instead of one Spark row per token.

A bundle is a row with a partition ``key``, a ``kind``, a sequence ``number`` within that kind, a ``total`` that Spark
can sum without decompressing anything, and a ``payload`` of numeric arrays. Bundles take a fraction of the space of
per-token rows and avoid per-token processing in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

BUNDLE_SCHEMA = "key long, kind long, number long, total double, payload array<struct<dtype: string, planes: array<binary>>>"

# This kind sorts last. A task buffers the few bundles of earlier kinds, then streams these one at a time.
STREAM_KIND = 99

_PAYLOAD_TYPE = pa.list_(
    pa.struct([("dtype", pa.string()), ("planes", pa.list_(pa.binary()))])
)


class Bundle(NamedTuple):
    """A bundle row received from the shuffle."""

    key: int
    kind: int
    number: int
    payload: list[dict]

    def arrays(self) -> list[np.ndarray]:
        """Decompress the payload into its original arrays."""
        return [_decompress_array(**compressed) for compressed in self.payload]


Receiver = Callable[[int, Iterator[Bundle]], Iterable[pa.RecordBatch]]


def make_bundle(
    key: int, kind: int, *arrays: np.ndarray, number: int = 0, total: float = 0
) -> pa.RecordBatch:
    """Compress ``arrays`` into a single-row record batch matching ``BUNDLE_SCHEMA``."""
    row = {
        "key": [int(key)],
        "kind": [int(kind)],
        "number": [number],
        "total": [float(total)],
    }
    return pa.record_batch(
        {
            **row,
            "payload": pa.array(
                [[_compress_array(values) for values in arrays]], _PAYLOAD_TYPE
            ),
        }
    )


def dispatch_bundles(
    bundles_df: DataFrame,
    num_keys: int,
    receiver: Receiver,
    schema: str = BUNDLE_SCHEMA,
) -> DataFrame:
    """Shuffle bundles into one partition per key and stream them to ``receiver``, sorted by kind and number."""
    partitioned_df = bundles_df.repartitionById(
        num_keys, bundles_df["key"].cast("int")
    ).sortWithinPartitions("key", "kind", "number")
    return partitioned_df.mapInArrow(partial(_receive_bundles, receiver), schema)


def _receive_bundles(
    receiver: Receiver, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.select(Bundle._fields).columns, strict=True)
    )
    for key, bundles in groupby(
        (Bundle(*(value.as_py() for value in row)) for row in rows), attrgetter("key")
    ):
        yield from receiver(key, bundles)


def _compress_array(values: np.ndarray) -> dict:
    """Split values into byte planes and compress each. All-zero high planes of non-negative integers are omitted."""
    width = values.itemsize
    if values.dtype.kind in "iu" and values.min(initial=0) >= 0:
        width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    little_endian = np.ascontiguousarray(values, values.dtype.newbyteorder("<"))
    planes = little_endian.view(np.uint8).reshape(-1, values.itemsize).T[:width]
    return {
        "dtype": little_endian.dtype.str,
        "planes": [zstandard.compress(plane.copy(), 1) for plane in planes],
    }


def _decompress_array(dtype: str, planes: list[bytes]) -> np.ndarray:
    raw_planes = [
        np.frombuffer(zstandard.decompress(plane), np.uint8) for plane in planes
    ]
    values = np.zeros(len(raw_planes[0]), dtype)
    for byte_index, raw_plane in enumerate(raw_planes):
        values.view(np.uint8)[byte_index :: values.itemsize] = raw_plane
    return values
