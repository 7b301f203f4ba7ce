"""A byte-level BPE tokenizer as two deterministic transducers in a row.

The scanner reads characters and emits a cut wherever a new piece of text begins. The merger reads the
bytes of a piece, and each of its transitions is annotated with the number of tokens that it emits.
"""

import itertools
import json
import re
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from tamiz.llm.kernels.arrays import (
    to_binary_array,
    sizes_to_offsets,
    from_binary_array,
    prefix_scan,
    row_sums,
)

# Scanner input symbols: four character classes, followed by four symbols that depend on lookahead.
(
    _LETTER,
    _DIGIT,
    _OTHER,
    _BLANK,
    _LEADING_SPACE,
    _LONE_BLANK,
    _SHORT_SUFFIX,
    _LONG_SUFFIX,
) = range(8)
# The state is the current pre-token's type, named after its opening symbol. No pre-token is open after a lone blank.
_N_STATES, _BETWEEN_PIECES = 8, _LONE_BLANK
# English contraction suffixes that form their own pre-token.
_CONTRACTION_SUFFIXES = re.compile("'(?:s|t|re|ve|m|ll|d)")

_COUNT_RADIX = 2**16
_MAX_TRANSITIONS = 2**19
_MAX_VECTORIZED_STEPS = 64


def _scanner_transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the scanner's next state and whether this symbol starts a new pre-token."""
    if state in (_LONG_SUFFIX, _SHORT_SUFFIX):
        return _SHORT_SUFFIX if state == _LONG_SUFFIX else _BETWEEN_PIECES, False
    if symbol in (_LONG_SUFFIX, _SHORT_SUFFIX) and state in (_OTHER, _LEADING_SPACE):
        return _OTHER, False
    if symbol in (_LETTER, _DIGIT, _OTHER):
        return symbol, state not in (symbol, _LEADING_SPACE)
    return symbol, not state == symbol == _BLANK


def _classify_character(character: str) -> int:
    """Return a character's class by probing the `tokenizers` library, whose Unicode tables are authoritative."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        (
            char_class
            for char_class, probe in enumerate("a1!")
            if len(pre_tokenize(probe + character)) == 1
        ),
        _BLANK,
    )


class _PreTokenScanner:
    """Finds pre-token boundaries with a parallel prefix scan, composing state maps through a lookup table."""

    def __init__(self, special_tokens: list[str]) -> None:
        self.special = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self.kinds = np.full(0x110000, -1, np.int8)
        self.kinds[:128] = [_classify_character(chr(code)) for code in range(128)]
        # Each symbol also has a start-of-text variant, offset by `_N_STATES`.
        transitions = [
            [_scanner_transition(state, symbol) for state in range(_N_STATES)]
            for symbol in range(_N_STATES)
        ]
        transitions += [[row[_BETWEEN_PIECES]] * _N_STATES for row in transitions]
        self.emits_cut = np.array(
            [[is_boundary for _, is_boundary in row] for row in transitions]
        )
        maps = [tuple(state for state, _ in row) for row in transitions]
        for first in maps:
            maps += {
                tuple(second[state] for state in first)
                for second in maps[: len(transitions)]
            } - set(maps)
        self.applied = np.array(maps, np.int8)
        map_ids = {state_map: map_id for map_id, state_map in enumerate(maps)}
        self.composed = np.array(
            [[map_ids[tuple(b[state] for state in a)] for b in maps] for a in maps],
            np.int16,
        )

    def _entry_states(self, map_ids: np.ndarray) -> np.ndarray:
        states = np.full(len(map_ids), _BETWEEN_PIECES, np.int8)
        if len(map_ids) > 1:
            pair_map_ids = map_ids[::2].astype(np.int16)
            pair_map_ids[: len(map_ids) // 2] = self.composed[
                map_ids[:-1:2], map_ids[1::2]
            ]
            states[::2] = self._entry_states(pair_map_ids)
            states[1::2] = self.applied[map_ids[:-1:2], states[:-1:2]]
        return states

    def _symbols(self, text: str, char_offsets: np.ndarray) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        unclassified = np.unique(code_points[self.kinds[code_points] < 0])
        self.kinds[unclassified] = [
            _classify_character(chr(code)) for code in unclassified
        ]
        symbols = self.kinds[code_points]
        is_start = np.zeros(len(code_points) + 1, bool)
        is_start[char_offsets] = True
        for token in self.special.finditer(text):
            symbols[token.start() : token.end()], is_start[list(token.span())] = (
                _LETTER,
                True,
            )
        for suffix in _CONTRACTION_SUFFIXES.finditer(text):
            if (
                symbols[suffix.start()] == _OTHER
                and not is_start[suffix.start() + 1 : suffix.end()].any()
            ):
                symbols[suffix.start()] = (
                    _SHORT_SUFFIX if len(suffix[0]) == 2 else _LONG_SUFFIX
                )
        last_blanks = np.flatnonzero(
            (symbols[:-1] == _BLANK) & (symbols[1:] != _BLANK) & ~is_start[1:-1]
        )
        symbols[last_blanks] = np.where(
            code_points[last_blanks] == ord(" "), _LEADING_SPACE, _LONE_BLANK
        )
        symbols[is_start[:-1]] += _N_STATES
        return symbols

    def cuts(self, data: np.ndarray, char_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offset of each pre-token in concatenated UTF-8 texts, followed by the total length."""
        symbols = self._symbols(data.tobytes().decode(), char_offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-1][data & 0xC0 != 0x80], is_boundary[-1] = (
            self.emits_cut[symbols, self._entry_states(symbols)],
            True,
        )
        return np.flatnonzero(is_boundary)


class _BpeMerger:
    """A BPE transducer whose state is the consumed bytes that could still merge with later input.

    The state space is too large to enumerate, so transitions are compiled lazily and the table is
    reset when full. Each entry is encoded as `next_state * _COUNT_RADIX + emitted_count`.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]]) -> None:
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.tokens = {left + right for left, right in merges} | {
            bytes([byte]) for byte in range(256)
        }
        self.unfinished = {
            token[:n] for token in self.tokens for n in range(1, len(token))
        }
        self._restart()

    def _restart(self) -> None:
        self.table: dict[int, int] = {}
        self.neighbours: dict[tuple[bytes, bytes], bool] = {}
        # Per state: its pending bytes, the length of the last token of each of their prefixes, and its token count.
        self.states, self.pending, self.last_lengths, self.final_counts = (
            {b"": 0},
            [b""],
            [b"\0"],
            [0],
        )

    def _can_follow(self, left: bytes, right: bytes) -> bool:
        """Check that BPE encodes `left + right` as these tokens. A sequence is valid if all adjacent pairs are."""
        if (is_valid := self.neighbours.get((left, right))) is None:
            parts = [bytes([byte]) for byte in left + right]
            while candidates := [
                (self.ranks[p], i)
                for i, p in enumerate(itertools.pairwise(parts))
                if p in self.ranks
            ]:
                i = min(candidates)[1]
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            is_valid = self.neighbours[left, right] = parts == (
                [left, right] if left else [right]
            )
        return is_valid

    def _compile(self, state: int, byte: int) -> int:
        buffer = self.pending[state] + bytes([byte])
        lengths = self.last_lengths[state]
        for start in range(len(buffer)):
            if buffer[start:] in self.tokens and self._can_follow(
                buffer[start - lengths[start] : start], buffer[start:]
            ):
                lengths += bytes([len(buffer) - start])
                break
        # For any continuation, a token starts at one of these offsets. The prefix shared by all paths to them is final.
        candidate_offsets = {
            start for start in range(len(buffer)) if buffer[start:] in self.unfinished
        } | {len(buffer)}
        while len(candidate_offsets) > 1:
            candidate_offsets.remove(end := max(candidate_offsets))
            candidate_offsets.add(end - lengths[end])
        committed_end = candidate_offsets.pop()
        emitted = _n_tokens(lengths, committed_end)
        if (pending := buffer[committed_end:]) not in self.states:
            self.states[pending] = len(self.pending)
            self.pending.append(pending)
            self.last_lengths.append(lengths[committed_end:])
            self.final_counts.append(_n_tokens(lengths, len(buffer)) - emitted)
        return self.states[pending] * _COUNT_RADIX + emitted

    def _transition(self, key: int) -> int:
        if (entry := self.table.get(key)) is None:
            entry = self.table[key] = self._compile(*divmod(key, 256))
        return entry

    def run(self, data: bytes) -> tuple[int, int]:
        """Consume bytes from the start of a pre-token and return the emitted token count and the resulting state."""
        state = emitted = 0
        for byte in data:
            state, count = divmod(self._transition(state * 256 + byte), _COUNT_RADIX)
            emitted += count
        return emitted, state

    def count(self, pre_token: bytes) -> int:
        """Count the tokens in one complete pre-token."""
        emitted, state = self.run(pre_token)
        return emitted + self.final_counts[state]

    def count_all(self, pre_tokens: pa.Array) -> np.ndarray:
        """Count the tokens in each pre-token. All but the long ones are vectorized, one byte position per step."""
        if len(self.table) > _MAX_TRANSITIONS:
            self._restart()
        data, offsets = from_binary_array(pre_tokens)
        sizes = np.diff(offsets)
        states, emitted = np.zeros((2, len(pre_tokens)), np.int64)
        rows = np.flatnonzero(sizes <= _MAX_VECTORIZED_STEPS)
        for step in range(sizes[rows].max(initial=0)):
            rows = rows[sizes[rows] > step]
            codes, keys = pd.factorize(states[rows] * 256 + data[offsets[rows] + step])
            states[rows], counts = np.divmod(
                np.array(list(map(self._transition, keys.tolist())))[codes],
                _COUNT_RADIX,
            )
            emitted[rows] += counts
        long_rows = np.flatnonzero(sizes > _MAX_VECTORIZED_STEPS)
        emitted[long_rows] = list(
            map(self.count, pre_tokens.take(long_rows).to_pylist())
        )
        return emitted + np.array(self.final_counts)[states]


def _n_tokens(last_lengths: bytes, end: int) -> int:
    count = 0
    while end:
        count, end = count + 1, end - last_lengths[end]
    return count


class StateMap(NamedTuple):
    """The effect of a text chunk on any transducer state.

    `head` holds the bytes before the first pre-token boundary, `emitted` counts the tokens emitted after
    it, and `pending` is the final state. With no boundary, `head` is the whole chunk and `pending` is None.
    """

    head: bytes
    emitted: int
    pending: bytes | None


class CountingTransducer:
    """Counts the tokens that a byte-level BPE tokenizer file gives, special tokens in the text included."""

    def __init__(self, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as file:
            tokenizer = json.load(file)
        _validate_tokenizer(tokenizer)
        # The file encodes printable bytes as themselves, and the rest as code points starting at U+0100.
        printable_bytes = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
        ]
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(printable_bytes)), start=256)
        )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in tokenizer["model"]["merges"]
        ]
        special_tokens = [token["content"] for token in tokenizer["added_tokens"]]
        self.merger = _BpeMerger(
            [
                tuple(part.translate(byte_decoder).encode("latin-1") for part in pair)
                for pair in merges
            ]
        )
        self.scanner = _PreTokenScanner(special_tokens)
        self.special = pa.array(special_tokens, pa.binary())
        # The scanner's state depends on at most this many characters of context on either side.
        self.margin = 2 * max(map(len, special_tokens), default=0) + 8

    def _piece_counts(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        pre_tokens = to_binary_array(data, boundaries).dictionary_encode()
        counts = np.where(
            pc.is_in(pre_tokens.dictionary, self.special),
            1,
            self.merger.count_all(pre_tokens.dictionary),
        )
        return counts[pre_tokens.indices.to_numpy()]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each complete text."""
        data, offsets = from_binary_array(texts)
        boundaries = self.scanner.cuts(
            data, sizes_to_offsets(pc.utf8_length(texts).to_numpy())
        )
        return row_sums(
            self._piece_counts(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    def state_map(self, left_context: str, text: str, right_context: str) -> StateMap:
        """Build a chunk's state map, given `margin` characters of context on each side.

        A special token belongs to the chunk in which it starts.
        """
        window, chunk_span = left_context + text + right_context, [
            len(left_context),
            len(left_context) + len(text),
        ]
        for token in self.scanner.special.finditer(window):
            chunk_span = [
                token.end() if token.start() < offset < token.end() else offset
                for offset in chunk_span
            ]
        start, end = (len(window[:offset].encode()) for offset in chunk_span)
        data = np.frombuffer(window.encode(), np.uint8)
        boundaries = self.scanner.cuts(data, np.array([0, len(window)]))
        boundaries = boundaries[(start <= boundaries) & (boundaries <= end)]
        if not len(boundaries):
            return StateMap(data[start:end].tobytes(), 0, None)
        prefix_map = StateMap(
            data[start : boundaries[0]].tobytes(),
            int(self._piece_counts(data, boundaries).sum()),
            b"",
        )
        return self.compose(
            prefix_map, StateMap(data[boundaries[-1] : end].tobytes(), 0, None)
        )

    def compose(self, first: StateMap, second: StateMap) -> StateMap:
        """Compose the state maps of two consecutive chunks. This operation is associative."""
        if first.pending is None:
            return second._replace(head=first.head + second.head)
        if second.pending is None:
            emitted, state = self.merger.run(first.pending + second.head)
            return StateMap(
                first.head, first.emitted + emitted, self.merger.pending[state]
            )
        spanning_count = self.merger.count(first.pending + second.head)
        return StateMap(
            first.head, first.emitted + spanning_count + second.emitted, second.pending
        )

    def running_counts(self, state_maps: list[StateMap]) -> list[int]:
        """Return the cumulative token count after each chunk, given all of a text's maps. The last is the total."""
        return [prefix.emitted for prefix in prefix_scan(state_maps, self.compose)]


def _validate_tokenizer(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[option]
        for token in tokenizer["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")
