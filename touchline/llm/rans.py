"""Static range asymmetric numeral system (rANS) coding of token ids (Duda, 2013; Giesen, 2014).

Frame layout (little-endian):

    header        magic, precision, lanes, ids per block, number of symbols, number of ids
    table         the symbols, then their frequencies, which sum to 2 ** precision
    checkpoints   per block: its word offset, the CRC-32 of its ids, and the state of each lane
    checksum      the CRC-32 of all the above
    words         32-bit coder output

Blocks share the frequency table but are otherwise independent. Within a block, consecutive ids go to different
lanes, whose output is interleaved in one stream. Each coding step is vectorized across all lanes and blocks.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from touchline.llm.batches import lengths_to_offsets

_MAGIC = b"rAN1"
_HEADER = "<4sHHIIQ"
_HEADER_BYTES = struct.calcsize(_HEADER)
# Renormalization keeps each state in [2 ** 31, 2 ** 63) between steps.
_STATE_LOWER_BOUND = np.uint64(1 << 31)
_WORD_BITS = np.uint64(32)


class CorruptFrameError(ValueError):
    """Raised when a frame is malformed or fails checksum validation."""


def encode(ids: np.ndarray, block_size: int = 8192, lanes: int = 8) -> bytes:
    """Encode non-negative `ids` as one frame, using a frequency table built from the full input."""
    ids = np.asarray(ids, "<u4")
    n_steps = max(1, -(-min(block_size, len(ids)) // lanes))
    n_blocks = -(-len(ids) // (n_steps * lanes))
    counts = np.bincount(ids) if len(ids) else np.ones(1, np.int64)
    symbols = np.flatnonzero(counts)
    precision = max(16, len(symbols).bit_length() + 3)
    freqs = (counts > 0) + counts * ((1 << precision) - len(symbols)) // counts.sum()
    freqs[counts.argmax()] += (1 << precision) - freqs.sum()
    cum_freqs = lengths_to_offsets(freqs).astype(np.uint64)
    freqs = freqs.astype(np.uint64)

    padded = np.pad(
        ids, (0, n_blocks * n_steps * lanes - len(ids)), constant_values=counts.argmax()
    )
    ids_by_step = np.ascontiguousarray(
        padded.reshape(n_blocks, n_steps, lanes).swapaxes(0, 1)
    )
    words = np.empty(ids_by_step.shape, "<u4")
    emitted = np.empty(ids_by_step.shape, bool)
    states = np.full((n_blocks, lanes), _STATE_LOWER_BOUND)
    for step in reversed(range(n_steps)):
        symbol = ids_by_step[step].astype(np.intp)
        symbol_freq = freqs[symbol]
        words[step], emitted[step] = states, states >= symbol_freq << np.uint64(
            63 - precision
        )
        quotient, remainder = np.divmod(
            states >> emitted[step] * _WORD_BITS, symbol_freq
        )
        states = (quotient << np.uint64(precision)) + remainder + cum_freqs[symbol]

    checkpoints = np.empty(n_blocks, _checkpoint_dtype(lanes))
    checkpoints["word"], checkpoints["states"] = (
        lengths_to_offsets(emitted.sum(axis=0).sum(axis=1))[:-1],
        states,
    )
    checkpoints["crc"] = [
        zlib.crc32(block) for block in padded.reshape(n_blocks, n_steps * lanes)
    ]
    metadata = struct.pack(
        _HEADER, _MAGIC, precision, lanes, n_steps * lanes, len(symbols), len(ids)
    )
    metadata += (
        symbols.astype("<u4").tobytes()
        + freqs[symbols].astype("<u4").tobytes()
        + checkpoints.tobytes()
    )
    return (
        metadata
        + struct.pack("<I", zlib.crc32(metadata))
        + words.swapaxes(0, 1)[emitted.swapaxes(0, 1)].tobytes()
    )


def decode(frame: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Return the ids at positions [start, stop) as uint32, decoding and verifying only the blocks that hold them."""
    if len(frame) < _HEADER_BYTES or not frame.startswith(_MAGIC):
        raise CorruptFrameError("Not a frame of token ids")
    _, precision, lanes, block_size, n_symbols, n_ids = struct.unpack_from(
        _HEADER, frame
    )
    n_blocks = -(-n_ids // max(1, block_size))
    checkpoint_type = _checkpoint_dtype(lanes)
    table_end = _HEADER_BYTES + 8 * n_symbols
    metadata_end = table_end + n_blocks * checkpoint_type.itemsize
    if (
        frame[metadata_end : metadata_end + 4]
        != struct.pack("<I", zlib.crc32(frame[:metadata_end]))
        or len(frame) % 4
    ):
        raise CorruptFrameError(
            "The frame is cut off, or its table or checkpoints are damaged"
        )

    start, stop, _ = slice(start, stop).indices(n_ids)
    first_block = start // block_size
    checkpoints = np.frombuffer(frame, checkpoint_type, n_blocks, table_end)[
        first_block : -(-stop // block_size)
    ]
    symbols, freqs = np.frombuffer(frame, "<u4", 2 * n_symbols, _HEADER_BYTES).reshape(
        2, -1
    )
    slot_to_symbol_idx = np.repeat(np.arange(n_symbols), freqs)
    cum_freqs = lengths_to_offsets(freqs).astype(np.uint64)
    freqs = freqs.astype(np.uint64)
    # Treat the checksum as word 0 so each cursor can point at the last word read.
    words = np.frombuffer(frame, "<u4", offset=metadata_end)
    cursors = checkpoints["word"].astype(np.intp)[:, None]

    states = checkpoints["states"].copy()
    decoded = np.empty((len(checkpoints), block_size // lanes, lanes), "<u4")
    for step in range(block_size // lanes):
        slots = states & np.uint64((1 << precision) - 1)
        symbol_idx = slot_to_symbol_idx[slots.view(np.int64)]
        decoded[:, step] = symbols[symbol_idx]
        states = (
            freqs[symbol_idx] * (states >> np.uint64(precision))
            + slots
            - cum_freqs[symbol_idx]
        )
        needs_renorm = states < _STATE_LOWER_BOUND
        word_offsets = cursors + needs_renorm.cumsum(axis=1)
        states = np.where(
            needs_renorm,
            states << _WORD_BITS | words.take(word_offsets, mode="clip"),
            states,
        )
        cursors = word_offsets[:, -1:]

    for block_idx, (block, crc) in enumerate(
        zip(decoded, checkpoints["crc"]), first_block
    ):
        if zlib.crc32(block) != crc:
            raise CorruptFrameError(f"Block {block_idx} does not match its checksum")
    return decoded.ravel()[
        start - first_block * block_size : max(start, stop) - first_block * block_size
    ]


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype([("word", "<u4"), ("crc", "<u4"), ("states", "<u8", (lanes,))])
