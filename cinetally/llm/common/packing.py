"""Serialization of named columns into a single compressed payload.

Integers are downcast and every array is byte-shuffled (split into byte planes) before compression,
so small numbers compress to nearly their entropy.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import zstandard

from cinetally.llm.common.arrays import (
    to_list_array,
    downcast_unsigned,
    lengths_to_offsets,
)
from cinetally.llm.common.words import from_utf8_buffers, to_utf8_buffers

Columns = dict[str, np.ndarray | pa.Array]


def pack(columns: Columns) -> bytes:
    """Serialize and compress named columns of numbers, strings or integer lists."""
    header, frames = [], []
    for name, column in columns.items():
        # A higher compression level helps with strings and lists, but not with plain numbers.
        compress = zstandard.ZstdCompressor(
            level=5 if isinstance(column, pa.Array) else 1
        ).compress
        for buffer_name, values in _parts(column).items():
            values = downcast_unsigned(values)
            byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T
            frames.append(compress(byte_planes.tobytes()))
            header.append((name, buffer_name, values.dtype.str, len(frames[-1])))
    return b"".join(
        [json.dumps(header, separators=(",", ":")).encode(), b"\n", *frames]
    )


def unpack(payload: bytes) -> Columns:
    """Deserialize a :func:`pack` payload. Integers are returned as int64, list items as int32."""
    offset = payload.index(b"\n") + 1
    column_buffers: dict[str, dict[str, np.ndarray]] = {}
    decompress = zstandard.ZstdDecompressor().decompress
    for name, buffer_name, dtype, size in json.loads(payload[:offset]):
        byte_planes = np.frombuffer(
            decompress(payload[offset : offset + size]), np.uint8
        )
        values = np.stack(byte_planes.reshape(np.dtype(dtype).itemsize, -1), axis=1)
        column_buffers.setdefault(name, {})[buffer_name] = values.reshape(-1).view(
            dtype
        )
        offset += size
    return {name: _unpack_column(buffers) for name, buffers in column_buffers.items()}


def _parts(column: np.ndarray | pa.Array) -> dict[str, np.ndarray]:
    if isinstance(column, pa.ListArray):
        return {
            "items": column.flatten().to_numpy(),
            "sizes": column.value_lengths().to_numpy(),
        }
    if isinstance(column, pa.Array):
        data, offsets = to_utf8_buffers(column)
        return {"utf8": data, "sizes": np.diff(offsets)}
    return {"values": column}


def _unpack_column(buffers: dict[str, np.ndarray]) -> np.ndarray | pa.Array:
    if "items" in buffers:
        return to_list_array(buffers["items"].astype(np.int32), buffers["sizes"])
    if "utf8" in buffers:
        return from_utf8_buffers(buffers["utf8"], lengths_to_offsets(buffers["sizes"]))
    values = buffers["values"]
    return values if values.dtype.kind == "f" else values.astype(np.int64)
