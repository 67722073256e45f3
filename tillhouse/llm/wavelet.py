"""The token shard file format: a compressed wavelet matrix.

See "The Wavelet Matrix" (Information Systems, 2015). The first bit plane holds the most significant
bit of every token. The tokens are then stably partitioned by that bit, zeros first, and the next
plane holds their next bit. Rank (counting ones) maps a position to the next plane, and select
(finding the n-th one or zero) maps it back. Tokens are stored only as these planes.

File layout, with little-endian integers:

1. a header: ``TWM1``, the plane count, the token count and the attachment size;
2. for each plane, the cumulative count of ones before each block, followed by the total;
3. the offsets of each block and of the attachment, relative to the end of this directory;
4. the planes in blocks of 65,536 bits, each a Zstandard frame with a checksum;
5. an opaque attachment defined by the writer.

A rank or select therefore reads one block, and counting a token reads at most two blocks per plane.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

BLOCK_BITS = 1 << 16

_MAGIC = b"TWM1"
_HEADER = struct.Struct("<4sIQQ")
_COUNT_DTYPE = np.dtype("<i8")


def serialize(tokens: np.ndarray, attachment: bytes = b"") -> bytes:
    """Serialize a sequence of non-negative token ids to the shard format."""
    max_token = int(tokens.max(initial=1))
    tokens = tokens.astype(np.min_scalar_type(max_token), copy=False)
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    frames, ones_before = [], []
    for bit in reversed(range(max_token.bit_length())):
        zeros, ones = [tokens[:0]], [tokens[:0]]
        for start in range(0, len(tokens), BLOCK_BITS):
            block = tokens[start : start + BLOCK_BITS]
            bits = (block & (1 << bit)) != 0
            frames.append(compressor.compress(np.packbits(bits)))
            zeros.append(block.compress(~bits))
            ones.append(block.compress(bits))
        ones_before.append(np.cumsum([len(chunk) for chunk in ones]))
        tokens = np.concatenate(zeros + ones)
    offsets = np.cumsum([0, *map(len, frames)])
    directory = np.concatenate([*ones_before, offsets]).astype(_COUNT_DTYPE)
    header = _HEADER.pack(_MAGIC, max_token.bit_length(), len(tokens), len(attachment))
    return b"".join([header, directory.tobytes(), *frames, attachment])


class WaveletMatrix:
    """A reader for an open token shard that loads only the blocks each query needs."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        header = file.read_at(_HEADER.size, 0)
        if len(header) < _HEADER.size or not header.startswith(_MAGIC):
            raise ValueError("Not a token shard")
        _, self._planes, self._length, self._attachment_size = _HEADER.unpack(header)
        self._blocks = -(-self._length // BLOCK_BITS)
        num_rank_entries = self._planes * (self._blocks + 1)
        directory_size = (
            num_rank_entries + self._planes * self._blocks + 1
        ) * _COUNT_DTYPE.itemsize
        directory = np.frombuffer(
            file.read_at(directory_size, _HEADER.size), _COUNT_DTYPE
        )
        self._ones_before = directory[:num_rank_entries].reshape(self._planes, -1)
        self._zeros = self._length - self._ones_before[:, -1]
        self._offsets = directory[num_rank_entries:] + _HEADER.size + directory_size

    def __len__(self) -> int:
        return self._length

    def attachment(self) -> bytes:
        return self._file.read_at(self._attachment_size, self._offsets[-1])

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        positions = np.array(positions, np.int64)
        if ((positions < 0) | (positions >= self._length)).any():
            raise IndexError("A position lies outside the shard")
        tokens = np.zeros(len(positions), np.int64)
        for plane in range(self._planes):
            ranks, next_ranks = np.split(
                self._rank(plane, np.append(positions, positions + 1)), 2
            )
            is_one = next_ranks > ranks
            tokens = 2 * tokens + is_one
            positions = np.where(is_one, self._zeros[plane] + ranks, positions - ranks)
        return tokens

    def count(self, token: int, end: int | None = None) -> int:
        """Count a token's occurrences before position ``end``, or in the whole shard by default."""
        start, stop = self._descend(token, self._length if end is None else end)
        return int(stop - start)

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        positions = np.arange(*self._descend(token, self._length))
        for plane in reversed(range(self._planes)):
            bit = self._bit(token, plane)
            positions = self._select(plane, bit, positions - bit * self._zeros[plane])
        return positions

    def decode(self) -> np.ndarray:
        """Decode all tokens by inverting each plane's stable partition, last plane first."""
        tokens = np.zeros(self._length, np.min_scalar_type((1 << self._planes) - 1))
        buffer = np.empty_like(tokens)
        for plane in reversed(range(self._planes)):
            zeros, ones = np.split(tokens, [self._zeros[plane]])
            ones |= 1 << (self._planes - 1 - plane)
            for block in range(self._blocks):
                bits = self._bits(plane, block)
                start = block * BLOCK_BITS
                start_rank, end_rank = self._ones_before[plane, block : block + 2]
                target = buffer[start : start + len(bits)]
                target[np.flatnonzero(bits)] = ones[start_rank:end_rank]
                target[np.flatnonzero(~bits)] = zeros[
                    start - start_rank : start + len(bits) - end_rank
                ]
            tokens, buffer = buffer, tokens
        return tokens

    def _bit(self, token: int, plane: int) -> int:
        return token >> (self._planes - 1 - plane) & 1

    def _descend(self, token: int, end: int) -> np.ndarray:
        """Map the token's occurrences before ``end`` to their range after the last plane."""
        in_range = 0 <= token < 1 << self._planes
        bounds = np.array([0, np.clip(end, 0, self._length) if in_range else 0])
        for plane in range(self._planes):
            ranks = self._rank(plane, bounds)
            bounds = (
                self._zeros[plane] + ranks
                if self._bit(token, plane)
                else bounds - ranks
            )
        return bounds

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position in a plane."""
        blocks, bit_offsets = np.divmod(positions, BLOCK_BITS)
        ranks = self._ones_before[plane, blocks]
        unaligned = np.flatnonzero(bit_offsets)
        for block, indices in _group_by_block(blocks[unaligned]):
            indices = unaligned[indices]
            ranks[indices] += self._bits(plane, block).cumsum()[
                bit_offsets[indices] - 1
            ]
        return ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th ``bit`` in a plane for each zero-based n in ``ranks``."""
        block_ranks = self._ones_before[plane, :-1]
        if not bit:
            block_ranks = np.arange(self._blocks) * BLOCK_BITS - block_ranks
        positions = np.empty_like(ranks)
        for block, indices in _group_by_block(
            np.searchsorted(block_ranks, ranks, side="right") - 1
        ):
            bit_offsets = np.flatnonzero(self._bits(plane, block) == bit)
            positions[indices] = (
                block * BLOCK_BITS + bit_offsets[ranks[indices] - block_ranks[block]]
            )
        return positions

    def _bits(self, plane: int, block: int) -> np.ndarray:
        start, end = self._offsets[plane * self._blocks + block :][:2]
        packed = zstandard.decompress(self._file.read_at(end - start, start))
        length = min(BLOCK_BITS, self._length - block * BLOCK_BITS)
        return np.unpackbits(np.frombuffer(packed, np.uint8), count=length).view(bool)


def _group_by_block(blocks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct block number with the indices where it occurs in ``blocks``."""
    order = np.argsort(blocks, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
        if len(indices):
            yield int(blocks[indices[0]]), indices
