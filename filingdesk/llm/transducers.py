"""State machines for byte-level BPE: encoding bytes to token ids and decoding ids to text."""

import struct
from collections.abc import Iterable, Mapping
from functools import partial
from itertools import pairwise
from os.path import commonprefix

from filingdesk.llm.tasks import WordCache

MAX_TRANSITIONS = 340_000

# Well-formed UTF-8 (RFC 3629): each lead byte range and its valid continuation byte ranges.
_TAIL = range(0x80, 0xC0)
_SEQUENCES = (
    (range(0xC2, 0xE0), (_TAIL,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _TAIL)),
    (range(0xE1, 0xED), (_TAIL, _TAIL)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _TAIL)),
    (range(0xEE, 0xF0), (_TAIL, _TAIL)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _TAIL, _TAIL)),
    (range(0xF1, 0xF4), (_TAIL, _TAIL, _TAIL)),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _TAIL, _TAIL)),
)
_CONTINUATION_RANGES = {
    lead: tail_ranges for leads, tail_ranges in _SEQUENCES for lead in leads
}


class MergeTransducer:
    """A lazily built deterministic transducer from bytes to token ids.

    The state holds the bytes read but not yet emitted. The token containing the latest byte must
    start at an offset where the remaining bytes form a token prefix, and each such offset fixes the
    tokenization before it. The common prefix of these candidate tokenizations is emitted, and the
    remaining bytes become the next state. State size is bounded by the vocabulary, regardless of
    input length.

    BPE merges run only to compile a state or transition on first use. At most ``max_transitions``
    are cached, which affects speed but not output. Ids are packed as little-endian unsigned 32-bit
    integers.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ) -> None:
        self._final_ids = WordCache(partial(_merge, ranks), max_transitions // 2)
        self._transitions = WordCache(
            _Compiler(ranks, self._final_ids).transition, max_transitions
        )

    def feed(self, data: bytes, state: bytes = b"") -> tuple[bytearray, bytes]:
        """Consume ``data`` starting from ``state``; return the finalized ids and the next state."""
        buffer, start, ids = state + data, 0, bytearray()
        for end in range(len(state) + 1, len(buffer) + 1):
            emitted, consumed = self._transitions[buffer[start:end]]
            ids += emitted
            start += consumed
        return ids, buffer[start:]

    def finish(self, state: bytes) -> bytes:
        """Return the remaining ids when the input ends in ``state``."""
        return self._final_ids[state]


class _Compiler:
    """Compiles transitions and interns identical outputs."""

    def __init__(
        self, ranks: Mapping[bytes, int], final_ids: Mapping[bytes, bytes]
    ) -> None:
        self._final_ids = final_ids
        lengths = {rank: len(token) for token, rank in ranks.items()}
        self._token_starts = {
            token[: end + 1] for token in ranks for end in range(len(token))
        }
        self._outputs = WordCache(partial(_with_length, lengths), len(ranks))

    def transition(self, buffer: bytes) -> tuple[bytes, int]:
        """Given a state plus one byte, return the ids to emit and the number of bytes consumed."""
        offsets = [
            offset
            for offset in range(len(buffer))
            if buffer[offset:] in self._token_starts
        ]
        shared_prefix = commonprefix(
            [self._final_ids[buffer[:offset]] for offset in offsets]
        )
        return self._outputs[shared_prefix[: len(shared_prefix) // 4 * 4]]


def _with_length(lengths: Mapping[int, int], ids: bytes) -> tuple[bytes, int]:
    return ids, sum(lengths[token_id] for (token_id,) in struct.iter_unpack("<I", ids))


def _merge(ranks: Mapping[bytes, int], data: bytes) -> bytes:
    tokens = [data[i : i + 1] for i in range(len(data))]
    while merges := [
        (rank, i)
        for i, (left, right) in enumerate(pairwise(tokens))
        if (rank := ranks.get(left + right)) is not None
    ]:
        _, i = min(merges)
        tokens[i] += tokens.pop(i + 1)
    return struct.pack(f"<{len(tokens)}I", *map(ranks.get, tokens))


class StreamDecoder:
    """Incrementally decodes token ids to text, buffering characters split across tokens.

    Unknown ids, invalid UTF-8 and an incomplete trailing character are replaced with U+FFFD.
    """

    def __init__(self, tokens: Mapping[int, bytes]) -> None:
        self._tokens = tokens
        self._held = b""

    def feed(self, ids: Iterable[int]) -> str:
        """Decode ``ids`` and return the newly completed characters."""
        data = self._held + b"".join(
            [self._tokens.get(token_id, b"\xff") for token_id in ids]
        )
        # UTF-8 is self-synchronizing, so the last three bytes determine the decoder state.
        expected, num_pending = (), 0
        for byte in data[-3:]:
            if expected and byte in expected[0]:
                expected = expected[1:]
                num_pending = num_pending + 1
            else:
                expected = _CONTINUATION_RANGES.get(byte, ())
                num_pending = 1
        boundary = len(data) - num_pending if expected else len(data)
        self._held = data[boundary:]
        return data[:boundary].decode(errors="replace")

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
