"""Byte pair encoding (BPE) by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if each adjacent token pair is the
encoding of its own bytes (van Antwerpen and Neubeck, "So many tokens, so little time", 2024). Each
prefix of a text therefore has exactly one valid last token: the one compatible with the last token
of the preceding prefix.
"""

import base64
import math
from functools import cache, lru_cache

_START = -1


class Vocabulary:
    """A ranked BPE vocabulary. Lower ranks merge first, and ties go to the leftmost merge."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.may_follow = lru_cache(2**18)(self._may_follow)
        self._history = cache(self._merge_history)

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a vocabulary file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            entries = filter(None, map(bytes.split, lines))
            return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def _merge_history(self, token: int) -> list[tuple[float, bytes, bytes]]:
        """Return (next merge rank, first part, last part) for each step in building a token.

        The list is empty if the token is unreachable through merges.
        """
        parts = [bytes([byte]) for byte in self.tokens[token]]
        history = []
        while len(parts) > 1:
            merge_ranks = (
                self.ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])
            )
            rank, pos = min((rank, pos) for pos, rank in enumerate(merge_ranks))
            if rank == math.inf:
                return []
            history.append((rank, parts[0], parts[-1]))
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return [*history, (math.inf, parts[0], parts[0])]

    def _may_follow(self, previous: int, token: int) -> bool:
        """Return whether both tokens are fully merged before any merge crosses their boundary."""
        right = self._history(token)
        if previous == _START or not right:
            return bool(right)
        left, i, j = self._history(previous), 0, 0
        while True:
            (left_rank, _, left_edge), (right_rank, right_edge, _) = left[i], right[j]
            boundary_rank = self.ranks.get(left_edge + right_edge, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                i += 1
            else:
                j += 1


class PrefixTable:
    """Tracks the last token of every prefix of a byte buffer across appends and edits."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._data = b""
        self._last = [_START]

    def append(self, suffix: bytes) -> None:
        """Append bytes to the buffer, leaving existing entries unchanged."""
        vocabulary, last = self._vocabulary, self._last
        rank_of = vocabulary.ranks.get
        may_follow = vocabulary.may_follow
        data = self._data = self._data + suffix
        for end in range(len(last), len(data) + 1):
            start = end - 1
            while (token := rank_of(data[start:end])) is None or not may_follow(
                last[start], token
            ):
                start -= 1
            last.append(token)

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Replace a byte range and recompute later entries until they match the old ones."""
        window = self._vocabulary.longest
        tail = self._data[stop:]
        old_entries = self._last[stop + 1 :]
        self._data = self._data[:start]
        del self._last[start + 1 :]
        self.append(new)
        for end in range(window, len(tail) + window, window):
            self.append(tail[end - window : end])
            if self._last[-window:] == old_entries[end - window : end]:
                self._data += tail[end:]
                self._last += old_entries[end:]
                return

    def ids(self) -> list[int]:
        """Return the buffer's token ids by backtracking from the end."""
        tokens, last = self._vocabulary.tokens, self._last
        ids, end = [], len(self._data)
        while end:
            ids.append(last[end])
            end -= len(tokens[last[end]])
        return ids[::-1]

    def encode(self, data: bytes) -> list[int]:
        """Encode ``data``, reusing the entries for its common prefix with the current buffer.

        Input that exactly matches a token returns that token, even if merges cannot reach it.
        """
        if (exact_match := self._vocabulary.ranks.get(data)) is not None:
            return [exact_match]
        prefix_length = 0
        for old, new in zip(self._data, data):
            if old != new:
                break
            prefix_length += 1
        self.replace(prefix_length, len(self._data), data[prefix_length:])
        return self.ids()
