"""Byte-pair merges as a finite-state transducer, built while it runs.

Merging by rank has a local rule: a sequence of tokens is the encoding of its bytes exactly if
each two neighbours would stay apart when merged on their own. So a text can be read byte by
byte. A state is the set of places in the vocabulary's prefix tree that tokens under way have
reached; states and transitions are made when first met, and there are no more of them than
places in the tree. Each state names the tokens that may end there, and the rule picks the one
that follows the token before it. Output leaves once all tokens under way agree on what came
before them, so only a short stretch of it is held.

Short pieces of text are read side by side, one byte of each at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

NOTHING = -1
NEVER = 1 << 60
SETTLE_BYTES = 1024
SHORT = 64
TOGETHER = 20_000
PAIR_BITS = 21


class MergeTransducer:
    """Tokens of byte strings by merge ranks, where a token's id is its rank and each byte is a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {i: b for b, i in ranks.items()}
        self.next: list[dict[int, int]] = [{}]
        self.token: list[int] = [NOTHING]
        for word, rank in ranks.items():
            node = 0
            for byte in word:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                    self.token.append(NOTHING)
                node = self.next[node][byte]
            self.token[node] = rank
        self.size = np.zeros(max(self.bytes_of) + 1, np.int32)
        self.size[list(self.bytes_of)] = [len(b) for b in self.bytes_of.values()]
        self.longest = int(self.size.max())
        self.halves = lru_cache(1 << 17)(self._halves)
        self.edge = lru_cache(1 << 17)(self._edge)
        self.pairs = np.full(1 << PAIR_BITS, -1, np.int64)  # pairs of tokens seen last, by a hash
        self.pair_apart = np.zeros(1 << PAIR_BITS, bool)
        self.states: dict[tuple[int, ...], int] = {}
        self.open: list[tuple[int, ...]] = []
        self.after = np.zeros((1024, 256), np.int32)  # the next state by state and byte, 0 if not met yet
        self.ending = np.zeros((1024, 2), np.int32)  # the longest token that may end, and the state that has the shorter ones
        self._state(())

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a byte, or if merges never make it."""
        word = self.bytes_of[token]
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank >= token:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def _edge(self, token: int, side: int) -> list[int]:
        """Tokens at one edge of a token while it is merged, from the single byte to the whole."""
        out = [token]
        while halves := self.halves(out[-1]):
            out.append(halves[side])
        return out[::-1]

    def _apart(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when their bytes are merged together."""
        if left == NOTHING:
            return True
        before, after, i, j = self.edge(left, 1), self.edge(right, 0), 0, 0
        while True:
            grow_left = before[i + 1] if i + 1 < len(before) else NEVER
            grow_right = after[j + 1] if j + 1 < len(after) else NEVER
            across = self.ranks.get(self.bytes_of[before[i]] + self.bytes_of[after[j]], NEVER)
            if across < grow_left and across <= grow_right and across < NEVER:  # of equal merges the leftmost comes first
                return False
            if grow_left == grow_right == NEVER:
                return True
            if grow_left <= grow_right:
                i += 1
            if grow_right <= grow_left:
                j += 1

    def _state(self, places: tuple[int, ...]) -> int:
        """The number of a set of places, the furthest first."""
        if places not in self.states:
            state = self.states[places] = len(self.open)
            self.open.append(places)
            if state == len(self.after):
                self.after = np.concatenate([self.after, np.zeros_like(self.after)])
                self.ending = np.concatenate([self.ending, np.zeros_like(self.ending)])
            for k, token in enumerate(self.token[n] for n in places):
                if token != NOTHING and (self.size[token] == 1 or self.halves(token)):
                    shorter = self._state(places[k + 1:])
                    self.ending[state] = token, shorter
                    break
        return self.states[places]

    def _step(self, state: int, byte: int) -> int:
        """The state after one more byte, where a token may also begin."""
        if not self.after[state, byte]:
            self.after[state, byte] = self._state(tuple(self.next[n][byte] for n in (*self.open[state], 0) if byte in self.next[n]))
        return int(self.after[state, byte])

    def _all_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_apart`` for many pairs."""
        pair = (left.astype(np.int64) + 1) << 32 | right
        slot = (pair.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        out, new = self.pair_apart[slot], np.flatnonzero(self.pairs[slot] != pair)
        if new.size:
            different, which = np.unique(pair[new], return_inverse=True)
            out[new] = np.array([self._apart((p >> 32) - 1, p & 0xFFFFFFFF) for p in different.tolist()])[which]
            self.pairs[slot[new]], self.pair_apart[slot[new]] = pair[new], out[new]
        return out

    def _side_by_side(self, words: list[bytes]) -> list[bytes]:
        """Tokens of short words, which are ordered from the longest to the shortest."""
        sizes = np.array([len(w) for w in words])
        data = np.array(words, f"S{sizes[0]}").view(np.uint8).reshape(len(words), -1)
        last = np.full((sizes[0] + 1, len(words)), NOTHING, np.int32)  # the token that ends at each place
        state = np.zeros(len(words), np.int32)
        for at in range(sizes[0]):
            state = state[:np.searchsorted(-sizes, -at)]
            byte = data[:state.size, at]
            after = self.after[state, byte]
            for s, b in {*zip(state[after == 0].tolist(), byte[after == 0].tolist(), strict=True)}:
                self._step(s, b)
            state = self.after[state, byte]
            rows, ends = np.arange(state.size), state
            while rows.size:
                token, shorter = self.ending[ends].T
                fits = self._all_apart(last[at + 1 - self.size[token], rows], token)
                last[at + 1, rows[fits]] = token[fits]
                rows, ends = rows[~fits], shorter[~fits]
        used, rows, place = np.zeros(last.shape, bool), np.arange(len(words)), sizes
        while rows.size:
            used[place, rows] = True
            place = place - self.size[last[place, rows]]
            rows, place = rows[place > 0], place[place > 0]
        ids, ends = last.T[used.T].astype("<i4").tobytes(), (4 * np.cumsum(used.sum(0))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _before(self, last: list[int], place: int) -> list[int]:
        """The tokens that lead to a place, where ``last`` has the token that ends at each."""
        out = []
        while place:
            out.append(last[place])
            place -= len(self.bytes_of[last[place]])
        return out[::-1]

    def _agreed(self, last: list[int], under_way: int) -> int:
        """The latest place that lies before all tokens under way, however they end."""
        places = set(range(len(last) - 1 - under_way, len(last)))
        while len(places) > 1:
            place = max(places)
            places.remove(place)
            places.add(place - len(self.bytes_of[last[place]]))
        return places.pop()

    def run(self, data: bytes) -> Iterator[list[int]]:
        """Tokens of a string of bytes of any length, in parts that leave while it is read."""
        apart, state, last = lru_cache(1 << 12)(self._apart), 0, [NOTHING]
        for start in range(0, len(data), SETTLE_BYTES):
            if start:
                place = self._agreed(last, min(self.longest, len(last) - 1))
                yield self._before(last, place)
                del last[:place]
            for byte in data[start:start + SETTLE_BYTES]:
                state = self._step(state, byte)
                token, shorter = self.ending[state].tolist()
                while not apart(last[len(last) - len(self.bytes_of[token])], token):
                    token, shorter = self.ending[shorter].tolist()
                last.append(token)
        yield self._before(last, len(last) - 1)

    def encode_all(self, words: list[bytes]) -> list[bytes]:
        """Tokens of pieces of text, as 32-bit numbers in a row; a piece that is itself a token is that token."""
        out: list[bytes] = [b""] * len(words)
        short = []
        for i, word in enumerate(words):
            if (whole := self.ranks.get(word)) is not None:
                out[i] = whole.to_bytes(4, "little")
            elif len(word) > SHORT:
                out[i] = b"".join(np.array(part, "<i4").tobytes() for part in self.run(word))
            elif word:
                short.append(i)
        short.sort(key=lambda i: -len(words[i]))
        for at in range(0, len(short), TOGETHER):
            part = short[at:at + TOGETHER]
            for i, ids in zip(part, self._side_by_side([words[i] for i in part]), strict=True):
                out[i] = ids
        return out
