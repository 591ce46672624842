"""Compact encodings for integer arrays exchanged between tasks."""

import numpy as np
import zstandard

from hearthledger.llm.arrays import lengths_to_offsets


def golomb_encode(values: np.ndarray) -> bytes:
    """Delta-encode ascending, non-negative integers with a Golomb-Rice code.

    The message contains the remainder width (one byte), all remainders, then all unary quotients.
    Uniformly distributed values take about log2(mean delta) + 1.5 bits each.
    """
    deltas = np.diff(values, prepend=0)
    width = max(int(deltas.mean()).bit_length() - 1, 0)
    remainders = np.empty((width, len(deltas)), np.uint8)
    for bit in range(width):
        remainders[bit] = (deltas >> bit) & 1
    stop_positions = np.cumsum((deltas >> width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    return (
        bytes([width])
        + np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()
    )


def golomb_decode(message: bytes, count: int) -> np.ndarray:
    width = message[0]
    bits = np.unpackbits(np.frombuffer(message, np.uint8, offset=1))
    deltas = (np.diff(np.flatnonzero(bits[width * count :]), prepend=-1) - 1) << width
    for bit, plane in enumerate(bits[: width * count].reshape(width, count)):
        deltas |= plane.astype(np.int64) << bit
    return np.cumsum(deltas)


def varint_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned integers as base-128 varints. Return the bytes and each value's offset."""
    values = values.astype(np.uint64)
    limits = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)
    offsets = lengths_to_offsets(limits.searchsorted(values, "right") + 1)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        values = values[has_more] >> np.uint64(7)
        positions = positions[has_more] + 1
    return data, offsets


def varint_decode(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(np.roll(data < 128, 1))
    values = np.zeros(len(positions), np.uint64)
    pending = np.arange(len(positions))
    for shift in np.arange(0, 64, 7, dtype=np.uint64):
        current_bytes = data[positions]
        values[pending] |= (current_bytes & 127).astype(np.uint64) << shift
        has_more = current_bytes > 127
        pending = pending[has_more]
        positions = positions[has_more] + 1
    return values


def planes_encode(values: np.ndarray) -> bytes:
    """Encode unsigned integers as compressed byte planes, least significant first.

    Each plane is a Zstandard block with its own entropy code. This gets within about one bit of
    the entropy for both hash deltas and counts, which are mostly very small.
    """
    width = int(values.max(initial=1)).bit_length() + 7 >> 3
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [bytes([width])]
    for plane in planes:
        chunks += stream.compress(plane.tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, stream.flush()])


def planes_decode(message: bytes) -> np.ndarray:
    width = message[0]
    data = zstandard.ZstdDecompressor().decompressobj().decompress(message[1:])
    values = np.zeros((len(data) // width, 8), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(data, np.uint8).reshape(width, -1)
    ):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()
