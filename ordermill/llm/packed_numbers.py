"""Serialize integer arrays to one compressed binary, which Spark transfers faster than arrays."""

import struct

import numpy as np
import pyarrow as pa

# Per-array header: element count, bytes per element, and compressed size.
_HEADER_FORMAT = "<IBI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


def pack_numbers(*arrays: np.ndarray) -> bytes:
    """Compress arrays of non-negative integers, storing only the byte planes each array needs."""
    parts = []
    for values in arrays:
        byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
        planes = (
            np.ascontiguousarray(values, "<i8")
            .view(np.uint8)
            .reshape(-1, 8)
            .T[:byte_width]
        )
        payload = pa.compress(planes.tobytes(), "zstd", asbytes=True)
        parts += [
            struct.pack(_HEADER_FORMAT, len(values), byte_width, len(payload)),
            payload,
        ]
    return b"".join(parts)


def unpack_numbers(packed: bytes) -> list[np.ndarray]:
    """Decode the output of `pack_numbers` into int64 arrays."""
    arrays, buffer = [], memoryview(packed)
    while buffer:
        length, byte_width, payload_size = struct.unpack_from(_HEADER_FORMAT, buffer)
        payload = buffer[_HEADER_BYTES : _HEADER_BYTES + payload_size]
        buffer = buffer[_HEADER_BYTES + payload_size :]
        planes = np.frombuffer(
            pa.decompress(payload, byte_width * length, "zstd"), np.uint8
        )
        values = np.zeros(length, "<i8")
        for byte_index, plane in enumerate(planes.reshape(byte_width, length)):
            values.view(np.uint8)[byte_index::8] = plane
        arrays.append(values)
    return arrays
