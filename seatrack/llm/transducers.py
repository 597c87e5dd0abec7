"""State machines for byte-level BPE: encoding bytes to tokens, and incrementally decoding UTF-8."""

from itertools import pairwise

_END_OF_INPUT = 256
# Merge cache size. Consecutive states reuse the same merges, so only recent results are worth caching.
_RECENT_MERGES = 4096
# Valid second-byte ranges for the UTF-8 lead bytes that restrict the next byte.
_SECOND_BYTE_RANGES = {
    0xE0: (0xA0, 0xBF),
    0xED: (0x80, 0x9F),
    0xF0: (0x90, 0xBF),
    0xF4: (0x80, 0x8F),
}
_CONTINUATION_BYTE_RANGE = (0x80, 0xBF)


class MergeTransducer:
    """A deterministic transducer from bytes to token ids, compiled lazily from merge ranks.

    The two sides of a BPE token boundary encode independently. Each candidate start of the current
    token (a position from which the remaining bytes are a prefix of some token) therefore determines
    all tokens before it. A state represents the set of these candidates. A transition emits their
    longest common prefix of tokens, and the next state is keyed by the remaining bytes: the
    lookahead, whose length is bounded by the ranks rather than by the input.

    The state space is very large, so only visited states are built. At ``max_transitions`` the transition
    table is cleared and rebuilt on demand, which bounds memory without affecting results.
    """

    def __init__(self, ranks: dict[bytes, int], max_transitions: int = 400_000):
        self._ranks = ranks
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._prefixes = {
            token[:length] for token in ranks for length in range(len(token))
        }
        self._max_transitions = max_transitions
        self._forget()

    def encode(self, piece: bytes) -> list[int]:
        """Encode one piece of text to token ids. A piece in the vocabulary maps directly to its id."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids, state = [], 0
        for symbol in (*piece, _END_OF_INPUT):
            state, emitted = self._transitions.get(state + symbol) or self._compile(
                state, symbol
            )
            ids += emitted
        return ids

    def lookahead(self) -> int:
        """Return the maximum number of bytes buffered by any state built so far."""
        return max(map(len, self._states))

    def _forget(self) -> None:
        # State ids are spaced so that state + symbol is a unique transition key.
        self._states = {b"": 0}
        self._held_back = [b""]
        self._transitions: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._merged: dict[bytes, tuple[int, ...]] = {}

    def _compile(self, state: int, symbol: int) -> tuple[int, tuple[int, ...]]:
        pending = self._held_back[state // (_END_OF_INPUT + 1)]
        if len(self._transitions) >= self._max_transitions:
            self._forget()
            state = self._state(pending)
        if symbol == _END_OF_INPUT:
            emitted = self._merge(pending)
        else:
            pending += bytes([symbol])
            candidates = [
                self._merge(pending[:i])
                for i in range(len(pending) + 1)
                if pending[i:] in self._prefixes
            ]
            emitted = min(candidates)
            max_candidate = max(candidates)
            while emitted != max_candidate[: len(emitted)]:
                emitted = emitted[:-1]
        next_state = self._state(pending[sum(map(self._lengths.get, emitted)) :])
        self._transitions[state + symbol] = transition = (next_state, emitted)
        return transition

    def _state(self, pending: bytes) -> int:
        if pending not in self._states:
            self._states[pending] = len(self._held_back) * (_END_OF_INPUT + 1)
            self._held_back.append(pending)
        return self._states[pending]

    def _merge(self, data: bytes) -> tuple[int, ...]:
        """Encode a short byte string by repeatedly merging the lowest-ranked pair, leftmost first on ties."""
        if data not in self._merged:
            if len(self._merged) >= _RECENT_MERGES:
                self._merged.clear()
            parts = [data[i : i + 1] for i in range(len(data))]
            ranks = self._ranks
            while merges := [
                (ranks[a + b], i)
                for i, (a, b) in enumerate(pairwise(parts))
                if a + b in ranks
            ]:
                i = min(merges)[1]
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self._merged[data] = tuple(map(ranks.get, parts))
        return self._merged[data]


class IncrementalUtf8Decoder:
    """Decodes a stream of byte chunks to text, buffering an incomplete trailing character.

    Invalid UTF-8 is replaced with U+FFFD, exactly as if the whole input were decoded at once.
    """

    def __init__(self):
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        data = self._unfinished + data
        # UTF-8 resynchronises at every lead byte, so the last three bytes determine the state.
        n_buffered, n_missing, (low, high) = 0, 0, _CONTINUATION_BYTE_RANGE
        for byte in data[-3:]:
            if n_missing and low <= byte <= high:
                n_buffered, n_missing, (low, high) = (
                    n_buffered + 1,
                    n_missing - 1,
                    _CONTINUATION_BYTE_RANGE,
                )
            elif 0xC2 <= byte <= 0xF4:
                n_buffered = 1
                n_missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
                low, high = _SECOND_BYTE_RANGES.get(byte, _CONTINUATION_BYTE_RANGE)
            else:
                n_missing = 0
        n_complete = len(data) - (n_buffered if n_missing else 0)
        self._unfinished = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer, returning U+FFFD if the input ended with an incomplete character."""
        remaining, self._unfinished = self._unfinished, b""
        return remaining.decode(errors="replace")
