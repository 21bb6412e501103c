"""Bulk array serialization for shuffles: each task sends one compressed row per destination group.

For word pairs this uses about a quarter of the bytes of one row per pair and avoids per-row overhead in the JVM.
"""

import marshal
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

SCHEMA = "recipient int, sender long, kind string, arrays binary"

_ARROW_SCHEMA = pa.schema(
    {
        "recipient": pa.int32(),
        "sender": pa.int64(),
        "kind": pa.string(),
        "arrays": pa.binary(),
    }
)
EMPTY_PACKETS = _ARROW_SCHEMA.empty_table()


def encode_packets(
    kind: str, sender: int, payloads: Iterable[tuple[int, Sequence[np.ndarray]]]
) -> pa.Table:
    """Serialize each (recipient, arrays) pair into one compressed row matching `SCHEMA`."""
    compress = zstandard.ZstdCompressor(level=3).compress
    rows = [
        {
            "recipient": int(recipient),
            "sender": sender,
            "kind": kind,
            "arrays": marshal.dumps(
                [
                    (array.dtype.str, compress(_shuffle_bytes(array)))
                    for array in map(_downcast_integers, arrays)
                ]
            ),
        }
        for recipient, arrays in payloads
    ]
    return pa.Table.from_pylist(rows, _ARROW_SCHEMA)


def decode_packets(rows: pa.Table, kind: str) -> dict[int, list[np.ndarray]]:
    """Decode packets of `kind` into arrays keyed by ascending sender. Signed integers use the smallest dtype that fits."""
    decompress = zstandard.ZstdDecompressor().decompress
    rows = rows.filter(pc.equal(rows["kind"], kind))
    packets = sorted(zip(rows["sender"].to_pylist(), rows["arrays"].to_pylist()))
    return {
        sender: [
            _unshuffle_bytes(decompress(data), np.dtype(dtype))
            for dtype, data in marshal.loads(payload)
        ]
        for sender, payload in packets
    }


def concat_payloads(
    payloads_by_sender: dict[int, list[np.ndarray]],
) -> list[np.ndarray]:
    """Concatenate the arrays at each payload position across all senders."""
    return [np.concatenate(arrays) for arrays in zip(*payloads_by_sender.values())]


def _downcast_integers(array: np.ndarray) -> np.ndarray:
    if array.dtype.kind != "i":
        return array
    return array.astype(
        np.min_scalar_type(
            min(int(array.min(initial=0)), -1 - int(array.max(initial=0)))
        )
    )


def _shuffle_bytes(array: np.ndarray) -> bytes:
    """Group bytes by position to improve compression. Skip uint64 hashes, which only repeat as whole values."""
    if array.dtype == np.uint64:
        return array.tobytes()
    return (
        np.ascontiguousarray(array)
        .view(np.uint8)
        .reshape(-1, array.itemsize)
        .T.tobytes()
    )


def _unshuffle_bytes(data: bytes, dtype: np.dtype) -> np.ndarray:
    if dtype == np.uint64:
        return np.frombuffer(data, dtype)
    return np.frombuffer(
        np.frombuffer(data, np.uint8).reshape(dtype.itemsize, -1).T.tobytes(), dtype
    )
