"""Canonical length-limited Huffman codes over integer ids, packed and unpacked with NumPy."""

from __future__ import annotations

import numpy as np

#: Longest code in bits. Up to 2**20 different ids fit, and a decoding table takes 5 MB.
LONGEST = 20
#: Ids between two noted bit offsets of a packed sequence.
STRIDE = 256


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits for each id, by package-merge; 0 for ids with count 0."""
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    weights, packages, levels = counts[used].astype(np.int64), np.empty(0, np.int64), []
    for _ in range(longest):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(used))
        packages = merged[order][: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take, bits = 2 * len(used) - 2, np.zeros(len(used), np.uint8)
    for is_leaf in reversed(levels):
        leaves = int(is_leaf[:take].sum())
        bits[:leaves] += 1
        take = 2 * (take - leaves)
    lengths[used] = bits
    return lengths


class Code:
    """The canonical code with the given lengths: shorter codes first, then smaller ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        used = used[np.argsort(lengths[used], kind="stable")]
        room = 1 << (LONGEST - self.lengths[used])
        first = np.cumsum(room) - room
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[used] = first >> (LONGEST - self.lengths[used])
        self.table = np.zeros(1 << LONGEST, np.uint32)
        self.table[: room.sum()] = np.repeat(used, room)

    def pack(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[bytes, np.ndarray, list[np.ndarray]]:
        """Pack sequences that lie one after another in ``ids``; each starts on a whole byte.

        Returns the bytes, the number of bytes of each sequence, and for each sequence
        the bit offset of every STRIDE-th id, counted from its own start.
        """
        bits = self.lengths[ids]
        ends = np.cumsum(bits)
        last = np.cumsum(sizes)
        edge = np.r_[0, ends][np.r_[0, last]]
        n_bytes = (np.diff(edge) + 7) // 8
        begin = (np.cumsum(n_bytes) - n_bytes) * 8
        at = ends - bits + np.repeat(begin - edge[:-1], sizes)
        code = self.codes[ids] << (64 - (at & 31) - bits).astype(np.uint64)
        words = int(n_bytes.sum()) // 4 + 2
        # No two codes share a bit, so sums of their parts are exact.
        packed = np.bincount(at >> 5, code >> np.uint64(32), words)
        packed += np.bincount((at >> 5) + 1, code & np.uint64(0xFFFFFFFF), words)
        marks = [at[e - n : e : STRIDE] - b for e, n, b in zip(last, sizes, begin, strict=True)]
        return packed.astype(">u4").tobytes()[: int(n_bytes.sum())], n_bytes, marks

    def unpack(self, packed: bytes, marks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Decode runs of up to STRIDE ids that start at the bit offsets ``marks``, all in step."""
        data = np.frombuffer(packed + bytes(8), np.uint8).astype(np.uint32)
        ahead = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        order = np.argsort(-sizes, kind="stable")
        at, left, to = marks[order], sizes[order], (np.cumsum(sizes) - sizes)[order]
        ids = np.empty(int(sizes.sum()), np.uint32)
        for step in range(int(sizes.max(initial=0))):
            live = np.searchsorted(-left, -step, "left")
            at, to = at[:live], to[:live]
            got = self.table[(ahead[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - LONGEST)]
            ids[to + step] = got
            at = at + self.lengths[got]
        return ids
