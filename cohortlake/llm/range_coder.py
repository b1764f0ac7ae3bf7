"""Range coding of token ids, many blocks at a time.

Each block starts from an empty model, so it can be read on its own. Three guesses at the
next id are offered, not mixed: the id that last followed the same two ids (order 2), the one that last
followed the same id (order 1), and how common each upper byte of an id is (order 0). They
share one table of adaptive frequencies, which drives the arithmetic coder: a block in which
predictions often hold spends little on them. All blocks of a batch advance together, one id
each at a time, which makes every step a few numpy operations; short blocks drop out as they end.
The lower byte of an id that no guess hits has no model and is stored as it is.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 4096
HEADER = struct.Struct("<III")  # ids, checksum of the ids, bytes that follow
MAX_ID = 0xFFFF
SLOTS = 4096  # remembered contexts of each order in a block
SYMBOLS = 258  # upper bytes, then "as order 2 predicts", then "as order 1 predicts"
GAIN = 15  # by which a symbol's frequency grows each time; keeps totals below BOTTOM
REFRESH = 32  # ids between updates of the cumulative frequencies
TOP, BOTTOM, WORD = np.uint64(1 << 24), np.uint64(1 << 16), np.uint64(0xFFFFFFFF)
EIGHT, SIXTEEN, TWENTY_FOUR = np.uint64(8), np.uint64(16), np.uint64(24)


class _Encoder:
    """Arithmetic coder state of a batch of blocks. Every step works on the first blocks only,
    which are the longest: the others have ended."""

    def __init__(self, lanes: int, room: int):
        self.low = np.zeros(lanes, dtype=np.uint64)
        self.range = np.full(lanes, WORD)
        self.out = np.zeros((lanes, room), dtype=np.uint8)
        self.size = np.zeros(lanes, dtype=np.int64)
        self.flat = np.zeros((lanes, room // 2), dtype=np.uint8)  # lower bytes, which are not coded
        self.n_flat = np.zeros(lanes, dtype=np.int64)

    def narrow(self, start: np.ndarray, width: np.ndarray, unit: np.ndarray) -> None:
        """Go on with the part of each range that a symbol owns; move settled bytes out."""
        low, span = self.low[:len(start)], self.range[:len(start)]
        low += start * unit
        np.multiply(width, unit, out=span)
        lanes = np.flatnonzero(((low ^ (low + span)) < TOP) | (span < BOTTOM))
        while len(lanes):
            low, span = self.low[lanes], self.range[lanes]
            cut = (np.uint64(0) - low) & (BOTTOM - np.uint64(1))
            span = np.where((low ^ (low + span)) < TOP, span, cut)
            self._byte(lanes, low)
            low, span = (low << EIGHT) & WORD, (span << EIGHT) & WORD
            self.low[lanes], self.range[lanes] = low, span
            lanes = lanes[((low ^ (low + span)) < TOP) | (span < BOTTOM)]

    def _byte(self, lanes: np.ndarray, low: np.ndarray) -> None:
        self.out[lanes, self.size[lanes]] = low >> TWENTY_FOUR
        self.size[lanes] += 1

    def refresh(self, cumulative: np.ndarray) -> None:
        """Take note of new frequencies."""

    def symbol(self, wanted: np.ndarray, unit: np.ndarray) -> np.ndarray:
        return wanted

    def lower(self, wanted: np.ndarray, literal: np.ndarray) -> np.ndarray:
        at = self.n_flat[:len(wanted)]
        self.flat[np.arange(len(wanted)), at] = wanted
        at += literal
        return wanted

    def finish(self) -> list[bytes]:
        """Each block's coded bytes, then its lower bytes, last one first."""
        lanes = np.arange(len(self.low))
        for _ in range(4):
            self._byte(lanes, self.low)
            self.low = (self.low << EIGHT) & WORD
        return [out[:size].tobytes() + flat[:n][::-1].tobytes()
                for out, size, flat, n in zip(self.out, self.size, self.flat, self.n_flat)]


class _Decoder(_Encoder):
    """Mirrors the encoder's state, and reads what the encoder is given."""

    def __init__(self, data: list[bytes]):
        super().__init__(len(data), 0)
        width = max(map(len, data), default=0) + 8
        self.data = np.stack([np.frombuffer(part.ljust(width, b"\0"), dtype=np.uint8) for part in data])
        self.last = np.array([len(part) - 1 for part in data])
        self.code = np.zeros(len(data), dtype=np.uint64)
        for _ in range(4):
            self._byte(np.arange(len(data)), self.low)

    def _byte(self, lanes: np.ndarray, low: np.ndarray) -> None:
        at = np.minimum(self.size[lanes], self.data.shape[1] - 1)
        self.code[lanes] = ((self.code[lanes] << EIGHT) & WORD) | self.data[lanes, at]
        self.size[lanes] += 1

    def refresh(self, cumulative: np.ndarray) -> None:
        # The frequencies of all blocks in one ascending row, so that one search serves them all.
        self.base = np.arange(len(cumulative), dtype=np.uint64) << SIXTEEN
        self.bounds = (cumulative + self.base[:, None]).ravel()
        self.most = cumulative[0, -1] - np.uint64(1)

    def symbol(self, wanted: np.ndarray, unit: np.ndarray) -> np.ndarray:
        n = len(unit)
        offset = np.minimum(((self.code[:n] - self.low[:n]) & WORD) // unit, self.most)
        found = np.searchsorted(self.bounds, self.base[:n] + offset, side="right") - 1 - np.arange(n) * (SYMBOLS + 1)
        return np.clip(found, 0, SYMBOLS - 1)

    def lower(self, wanted: np.ndarray, literal: np.ndarray) -> np.ndarray:
        at = self.last[:len(literal)]
        found = self.data[np.arange(len(literal)), at].astype(np.int64)
        at -= literal
        return found


def _code(coder: _Encoder, ids: np.ndarray, lengths: np.ndarray) -> None:
    """Pass all ids through ``coder``: an encoder writes them, a decoder fills them in.
    ``ids`` has a row for each place in the blocks and a column for each block, longest first."""
    n = len(lengths)
    second_order, first_order = np.zeros((2, n * SLOTS), dtype=np.uint16)
    counts = np.ones((n, SYMBOLS), dtype=np.int32)
    cumulative = np.zeros((n, SYMBOLS + 1), dtype=np.uint64)
    flat_counts, bounds = counts.reshape(-1), cumulative.reshape(-1)
    lanes, before, last = np.arange(n), np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    running = np.searchsorted(-lengths, -np.arange(len(ids)), side="left")  # blocks longer than each place
    for step, (now, n) in enumerate(zip(ids, running)):
        if step % REFRESH == 0:
            np.cumsum(counts, axis=1, out=cumulative[:, 1:])
            total = cumulative[0, -1]  # equal in all blocks that go on
            coder.refresh(cumulative)
        if n < len(lanes):
            lanes, before, last = lanes[:n], before[:n], last[:n]
        now = now[:n]
        at_second = lanes * SLOTS + (before * 40503 + last * 30011 >> 3) % SLOTS
        at_first = lanes * SLOTS + last % SLOTS
        second, first = second_order[at_second], first_order[at_first]
        unit = coder.range[:n] // total
        symbol = coder.symbol(np.where(now == second, 256, np.where(now == first, 257, now >> 8)), unit)
        at = lanes * (SYMBOLS + 1) + symbol
        start = bounds[at]
        coder.narrow(start, bounds[at + 1] - start, unit)
        flat_counts[lanes * SYMBOLS + symbol] += GAIN
        literal = symbol < 256
        now[:] = np.where(literal, symbol * 256 + coder.lower(now & 255, literal), np.where(symbol == 256, second, first))
        second_order[at_second] = first_order[at_first] = now
        before, last = last, now


def _longest_first(lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Places of the blocks that hold ids, and their lengths."""
    lengths = np.array(lengths, dtype=np.int64)
    places = np.argsort(-lengths, kind="stable")[:np.count_nonzero(lengths)]
    return places, lengths[places]


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """Each block of at most ``BLOCK`` ids as bytes: header, then coded ids."""
    coded = [b""] * len(blocks)
    places, lengths = _longest_first([len(block) for block in blocks])
    if len(places):
        ids = np.zeros((lengths[0], len(places)), dtype=np.int64)
        for lane, at in enumerate(places):
            ids[:lengths[lane], lane] = blocks[at]
        if not 0 <= ids.min() <= ids.max() <= MAX_ID:
            raise ValueError(f"token ids must lie in 0..{MAX_ID}")
        coder = _Encoder(len(places), len(ids) * 2 + 16)
        _code(coder, ids, lengths)
        for at, data in zip(places, coder.finish()):
            coded[at] = data
    return [HEADER.pack(len(block), zlib.crc32(np.asarray(block).astype("<u4").tobytes()), len(data)) + data
            for block, data in zip(blocks, coded)]


def split_blocks(data: bytes) -> list[bytes]:
    """The blocks of a file's bytes, headers included."""
    found, at = [], 0
    while at < len(data):
        end = at + HEADER.size + HEADER.unpack_from(data, at)[2]
        found.append(data[at:end])
        at = end
    return found


def decode_blocks(blocks: list[bytes]) -> list[np.ndarray]:
    """The ids of each block. A block whose ids do not fit its checksum raises ValueError."""
    heads = [HEADER.unpack_from(block) for block in blocks]
    found = [np.zeros(0, dtype="<u4")] * len(blocks)
    places, lengths = _longest_first([head[0] for head in heads])
    if len(places):
        ids = np.zeros((lengths[0], len(places)), dtype=np.int64)
        _code(_Decoder([blocks[at][HEADER.size:] for at in places]), ids, lengths)
        for lane, at in enumerate(places):
            found[at] = ids[:lengths[lane], lane].astype("<u4")
    for ids, head in zip(found, heads):
        if zlib.crc32(ids.tobytes()) != head[1]:
            raise ValueError("damaged block of token ids")
    return found
