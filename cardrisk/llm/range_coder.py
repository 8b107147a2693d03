"""Compress a block of token ids with an adaptive, context-mixing range coder.

A block is split into lanes of consecutive ids. All lanes advance one id per step, so NumPy can
vectorise the arithmetic. Each lane has its own range coder, and all lanes share one model that is
reset for every block. Integer-only arithmetic keeps decoding deterministic across machines.

Block layout (all numbers are little-endian):

    "TKC1" | id count u32 | alphabet size u32 | CRC-32 of the ids as u32
    | words per lane u16... | lane words u32... | CRC-32 of all preceding bytes
"""

import struct
import zlib

import numpy as np

from cardrisk.llm.batches import lengths_to_offsets, concat_ranges

MAX_ALPHABET = 2**19

_MAGIC = b"TKC1"
_HEADER = struct.Struct("<4sIII")
_IDS_PER_LANE = 512
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_PAIR_BITS = 20
_REFRESH_STEPS = 64
_WORD = 2**32


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class _ContextModel:
    """Models the distribution of each lane's next id as a weighted mixture of three predictors.

    Order 0 uses the id frequencies seen so far. Orders 1 and 2 each predict one id from the last
    one or two ids, with a confidence from 0 to 3. The weights reflect how often each order was
    correct in steps with the same confidences and the same agreement between the predictions.
    """

    def __init__(self, num_lanes: int, alphabet_size: int) -> None:
        self._alphabet = alphabet_size
        self._counts = np.zeros(alphabet_size, np.int64)
        self._outcomes = np.ones((32, 3), np.int64)
        # One slot per id, then one per hashed id pair. Each stores 4 * predicted id + confidence.
        self._slots = np.zeros(alphabet_size + 2**_PAIR_BITS, np.int32)
        self._contexts = np.repeat([[0], [alphabet_size]], num_lanes, axis=1)
        self._steps = 0
        self._unseen: list[tuple[np.ndarray, np.ndarray]] = []
        self._rescale()
        self._predict()

    def _rescale(self) -> None:
        scaled_counts = 16 * self._counts + (self._steps == 0)
        free_mass = 2**_FREQUENCY_BITS - self._alphabet
        self._frequency = (1 + scaled_counts * free_mass // scaled_counts.sum()).astype(
            np.int32
        )
        self._below = lengths_to_offsets(self._frequency).astype(np.int32)
        self._id_at = None
        totals = self._outcomes.sum(axis=1)
        weights = self._outcomes[:, 1:].T * (2**_WEIGHT_BITS - 1) // totals
        self._weights = np.ascontiguousarray(weights, np.int32)

    def _predict(self) -> None:
        self._held = self._slots.take(self._contexts)
        self._guess, self._confidence = self._held >> 2, self._held & 3
        predictions_agree = self._guess[0] == self._guess[1]
        self._situation = (
            8 * self._confidence[0] + 2 * self._confidence[1] + predictions_agree
        )
        weights = self._weights.take(self._situation, axis=1)
        self._base = 2**_WEIGHT_BITS - weights[0] - weights[1]
        self._mass = weights << _FREQUENCY_BITS

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each lane's target."""
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(self._alphabet, dtype=np.int32), self._frequency
            )
        starts = self._base * self._below.take(self._guess)
        swapped = self._guess[1] < self._guess[0]
        starts[0] += self._mass[1] * swapped
        starts[1] += self._mass[0] * ~swapped
        mass_below = np.minimum(np.maximum(targets - starts, 0), self._mass)
        return self._id_at.take(
            (targets - mass_below[0] - mass_below[1]) // self._base, mode="clip"
        )

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and width of each id's interval, then update the model with the ids."""
        hit = self._guess == ids
        mass_below = self._mass * (self._guess < ids)
        hit_mass = self._mass * hit
        start = self._base * self._below.take(ids) + mass_below[0] + mass_below[1]
        width = self._base * self._frequency.take(ids) + hit_mass[0] + hit_mass[1]
        self._learn(ids, hit)
        self._predict()
        return start.astype(np.uint64), width.astype(np.uint64)

    def _learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        updated_slots = self._held + (hit & (self._confidence < 3)) - ~hit
        should_replace = ~hit & (self._confidence == 0)
        self._slots.put(
            self._contexts, updated_slots + should_replace * (4 * ids - updated_slots)
        )
        pair_hash = (self._contexts[0] * MAX_ALPHABET + ids) * 0x2545F4914F6CDD1D
        self._contexts[1] = self._alphabet + (
            (pair_hash >> 64 - _PAIR_BITS) & 2**_PAIR_BITS - 1
        )
        self._contexts[0] = ids
        self._unseen.append((ids, 3 * self._situation + (hit[0] | hit[1]) + hit[1]))
        self._steps += 1
        if self._steps % _REFRESH_STEPS == 0 or self._steps.bit_count() == 1:
            pending_ids, outcomes = map(np.concatenate, zip(*self._unseen))
            self._counts += np.bincount(pending_ids, minlength=self._alphabet)
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 3)
            self._unseen = []
            self._rescale()


def _lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = max(-(-num_ids // _IDS_PER_LANE), 1)
    return num_lanes, -(-num_ids // num_lanes)


def _encode_lanes(
    ids_by_step: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode one row of ids per step. Return the word count per lane and the concatenated words."""
    num_lanes = ids_by_step.shape[1]
    lane_capacity = len(ids_by_step) + 2
    model = _ContextModel(num_lanes, alphabet_size)
    low, span = np.zeros(num_lanes, np.uint64), np.full(num_lanes, 2**64 - 1, np.uint64)
    carry = np.zeros(num_lanes, bool)
    words, lane_starts = (
        np.zeros(num_lanes * lane_capacity, np.uint64),
        np.arange(num_lanes) * lane_capacity,
    )
    cursor = lane_starts.copy()

    def emit_words(lanes: np.ndarray) -> None:
        lane_low, positions = low[lanes], cursor[lanes]
        words[positions] = (lane_low >> 32) + carry[lanes] * np.uint64(_WORD)
        low[lanes], cursor[lanes], carry[lanes] = lane_low << 32, positions + 1, False
        span[lanes] <<= 32

    for ids in ids_by_step:
        start, width = model.advance(ids)
        span >>= _TOTAL_BITS
        start *= span
        low += start
        carry |= low < start
        span *= width
        emit_words(np.flatnonzero(span < _WORD))
    for _ in range(2):
        emit_words(np.arange(num_lanes))
    words = words[concat_ranges(lane_starts, cursor - lane_starts)]
    while (carries := words >> 32).any():
        words &= _WORD - 1
        words[:-1] += carries[1:]
    return cursor - lane_starts, words


def _decode_lanes(
    lane_sizes: np.ndarray, words: np.ndarray, num_steps: int, alphabet_size: int
) -> np.ndarray:
    model = _ContextModel(len(lane_sizes), alphabet_size)
    cursor = lengths_to_offsets(lane_sizes)[:-1] + 2
    code = words[cursor - 2] << 32 | words[cursor - 1]
    span = np.full(len(lane_sizes), 2**64 - 1, np.uint64)
    ids = np.empty((num_steps, len(lane_sizes)), np.int32)
    for step in range(num_steps):
        span >>= _TOTAL_BITS
        ids[step] = model.find((code // span).astype(np.int32))
        start, width = model.advance(ids[step])
        code -= span * start
        span *= width
        refill_lanes = np.flatnonzero(span < _WORD)
        positions = cursor[refill_lanes]
        code[refill_lanes], cursor[refill_lanes] = (
            code[refill_lanes] << 32 | words[positions],
            positions + 1,
        )
        span[refill_lanes] <<= 32
    return ids


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids serialised as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def compress(ids: np.ndarray) -> bytes:
    """Compress token ids into a block."""
    alphabet_size = int(ids.max(initial=0)) + 1
    if alphabet_size > MAX_ALPHABET or ids.min(initial=0) < 0:
        raise ValueError(f"ids must be from 0 to {MAX_ALPHABET - 1}")
    ids_by_lane = np.zeros(_lane_shape(len(ids)), np.int32)
    ids_by_lane.reshape(-1)[: len(ids)] = ids
    lane_sizes, words = _encode_lanes(
        np.ascontiguousarray(ids_by_lane.T), alphabet_size
    )
    header = _HEADER.pack(_MAGIC, len(ids), alphabet_size, ids_crc32(ids))
    body = header + lane_sizes.astype("<u2").tobytes() + words.astype("<u4").tobytes()
    return body + zlib.crc32(body).to_bytes(4, "little")


def decompress(block: bytes) -> np.ndarray:
    """Decompress a block into token ids, verifying both checksums."""
    body = block[:-4]
    checksum = int.from_bytes(block[-4:], "little")
    if not body.startswith(_MAGIC) or zlib.crc32(body) != checksum:
        raise CorruptBlockError("the block's bytes don't match their checksum")
    _, num_ids, alphabet_size, expected_crc = _HEADER.unpack_from(body)
    num_lanes, num_steps = _lane_shape(num_ids)
    lane_sizes = np.frombuffer(body, "<u2", num_lanes, _HEADER.size)
    words = np.frombuffer(body, "<u4", offset=_HEADER.size + lane_sizes.nbytes).astype(
        np.uint64
    )
    ids = _decode_lanes(lane_sizes, words, num_steps, alphabet_size).T.reshape(-1)[
        :num_ids
    ]
    if ids_crc32(ids) != expected_crc:
        raise CorruptBlockError("the decoded ids don't match their checksum")
    return ids
