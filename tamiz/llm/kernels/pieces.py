"""SentencePiece encoding as a best-path (Viterbi) search in the max-plus semiring.

A path's score is the sum of its piece scores, or minus infinity if BPE would tokenise the concatenation
of two adjacent pieces differently. Exactly one path has a finite score, and it equals the BPE encoding
of the whole text. Since each step depends only on the previous piece, a text segment can be summarised
by a transfer matrix between the pieces that can span its two boundaries.
"""

import functools
import itertools
import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tamiz.llm.kernels.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    from_binary_array,
    from_list_array,
    prefix_scan,
)

_SPACE_MARK = "▁"
_WORD_START = re.compile("(?<=[^ ]) ")
# The forward pass is vectorised across many segments (lanes). Longer words are first split at piece boundaries.
_LANE_CHARS = 96

# A boundary state describes the piece containing the first character after a boundary: (chars before, chars after).
State = tuple[int, int]
TransferMatrix = dict[tuple[State, State], float]
_BOUNDARY_STATE: State = (0, 0)


def multiply(left: TransferMatrix, right: TransferMatrix) -> TransferMatrix:
    """Return the max-plus product of two sparse matrices, treating missing entries as minus infinity."""
    product: TransferMatrix = {}
    for ((left_in, left_out), left_score), (
        (right_in, right_out),
        right_score,
    ) in itertools.product(left.items(), right.items()):
        if left_out == right_in:
            product[left_in, right_out] = max(
                product.get((left_in, right_out), -np.inf), left_score + right_score
            )
    return product


def compute_boundary_overhangs(transfers: list[TransferMatrix]) -> list[int]:
    """Given the matrices of all chunks of a text, return how far before each boundary the best path's piece starts."""
    states = [_BOUNDARY_STATE]
    for prefix_matrix, chunk_matrix in reversed(
        list(zip(prefix_scan(transfers, multiply), transfers[1:]))
    ):
        totals = {
            state: score + chunk_matrix.get((state, states[-1]), -np.inf)
            for (_, state), score in prefix_matrix.items()
        }
        states.append(max(totals, key=totals.get))
    return [0, *(overhang for overhang, _ in reversed(states))]


class _ViterbiPaths(NamedTuple):
    """The best path for every prefix of each segment: its last piece, first piece length and score."""

    bounds: np.ndarray
    last: np.ndarray
    first_length: np.ndarray
    score: np.ndarray


class PieceModel:
    """A SentencePiece BPE model with byte fallback and no normalisation, compiled into arrays."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = model.get_piece_size()
        self.unknown = model.unk_id()
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_byte,
            model.is_unused,
        )
        normal_pieces = [
            piece
            for piece in range(self.size)
            if not any(check(piece) for check in special_checks)
        ]
        self.ids = {
            model.id_to_piece(piece).replace(_SPACE_MARK, " "): piece
            for piece in normal_pieces
        }
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.scores = np.array([model.get_score(piece) for piece in range(self.size)])
        self.longest = max(map(len, self.ids))
        self.lengths = np.ones(self.size, int)
        self.lengths[normal_pieces] = list(map(len, self.ids))

        piece_bytes = {piece: text.encode() for text, piece in self.ids.items()}
        piece_bytes |= {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids.tolist())
        }
        piece_bytes[self.unknown] = model.decode([self.unknown]).encode()
        self.spellings = pa.array(
            [piece_bytes.get(piece, b"") for piece in range(self.size)],
            pa.large_binary(),
        )
        self._index_spellings()
        self._record_merges()

        probe = "  Unbelievably ﬁne\ttokenisations \U0001f9ff "
        if any(map(_WORD_START.search, self.ids)) or self.encode(pa.array([probe]))[
            0
        ].as_py() != model.encode(probe):
            raise ValueError(
                f"{model_file} is not a BPE model with byte fallback and without normalisation"
            )

    def _index_spellings(self) -> None:
        """Build the vocabulary trie. `edges[n]` encodes the parent node and character piece leading to node n + 1."""
        self.char_pieces = np.full(0x110000, self.unknown, np.int32)
        single_chars = [text for text in self.ids if len(text) == 1]
        self.char_pieces[list(map(ord, single_chars))] = [
            self.ids[text] for text in single_chars
        ]
        prefixes = sorted({text[:n] for text in self.ids for n in range(len(text) + 1)})
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        edges = [
            nodes[prefix[:-1]] * self.size + self.ids[prefix[-1]]
            for prefix in prefixes[1:]
        ]
        self.edges = pd.Index([*edges, self.unknown])
        self.node_pieces = np.array(
            [*(self.ids.get(prefix, -1) for prefix in prefixes), self.unknown]
        )

    def _record_merges(self) -> None:
        """Record each piece's BPE merge sequence: the first and last part and the next merge's score at each step."""
        self.heads, self.tails = np.full(
            (2, self.size * self.longest), self.unknown, np.int32
        )
        self.next_scores = np.full(self.size * self.longest, -np.inf, np.float32)
        scores = {text: self.scores[piece].item() for text, piece in self.ids.items()}
        pairs = {}
        for text, piece in self.ids.items():
            parts = list(text)
            for step in range(piece * self.longest, piece * self.longest + len(text)):
                self.heads[step], self.tails[step] = (
                    self.ids[parts[0]],
                    self.ids[parts[-1]],
                )
                merge_scores = [
                    scores.get(left + right, -np.inf)
                    for left, right in itertools.pairwise(parts)
                ]
                if (best_score := max(merge_scores, default=-np.inf)) > -np.inf:
                    self.next_scores[step], pos = best_score, merge_scores.index(
                        best_score
                    )
                    parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            if len(parts) > 1:
                self.scores[piece] = -np.inf
            splits = (
                (self.ids.get(text[:n]), self.ids.get(text[n:]))
                for n in range(1, len(text))
            )
            pairs |= {
                left * self.size + right: scores[text]
                for left, right in splits
                if None not in (left, right)
            }
        self.pairs, self.pair_scores = pd.Index(list(pairs)), np.array(
            [*pairs.values(), -np.inf], np.float32
        )

    def _link_scores(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return transition scores: 0 where two pieces can be adjacent, and minus infinity otherwise.

        They can be adjacent if, when their merges are replayed, no merge across their boundary takes priority.
        """
        inverse, pairs = pd.factorize(left.astype(np.int64) * self.size + right)
        transition_scores = np.zeros(len(pairs))
        active = np.arange(len(pairs))
        left_step = pairs // self.size * self.longest
        right_step = pairs % self.size * self.longest
        while len(active):
            boundary_pairs = (
                self.tails[left_step].astype(np.int64) * self.size
                + self.heads[right_step]
            )
            cross_score = self.pair_scores[self.pairs.get_indexer(boundary_pairs)]
            left_score = self.next_scores[left_step]
            right_score = self.next_scores[right_step]
            merges_across = (cross_score > left_score) & (cross_score >= right_score)
            transition_scores[active[merges_across]] = -np.inf
            still_active = ~merges_across & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left_first = left_score >= right_score
            left_step = (left_step + left_first)[still_active]
            right_step = (right_step + ~left_first)[still_active]
            active = active[still_active]
        return transition_scores[inverse]

    def _best_paths(
        self, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> _ViterbiPaths:
        """Run the Viterbi forward pass on many segments at once, tracking partial trie matches by their origin."""
        sizes = ends - starts
        bounds = sizes_to_offsets(ends - starts + 1)
        last_piece = np.full(bounds[-1], self.unknown, np.int32)
        first_length = np.zeros(bounds[-1], np.int32)
        score = np.full(bounds[-1], -np.inf)
        score[bounds[:-1]] = 0
        active_rows = np.arange(len(sizes))
        rows = nodes = origins = active_rows[:0]
        for step in range(sizes.max(initial=0)):
            active_rows = active_rows[sizes[active_rows] > step]
            rows = np.concatenate([rows, active_rows])
            origins = np.concatenate([origins, bounds[active_rows] + step])
            nodes = np.concatenate([nodes, np.zeros_like(active_rows)])
            nodes = (
                self.edges.get_indexer(
                    nodes * self.size + self.char_pieces[chars[starts[rows] + step]]
                )
                + 1
            )

            matched = np.flatnonzero(self.node_pieces[nodes] >= 0)
            piece = self.node_pieces[nodes[matched]]
            origin = origins[matched]
            cell = bounds[rows[matched]] + step + 1
            total = (
                score[origin]
                + self.scores[piece]
                + self._link_scores(last_piece[origin], piece)
            )
            np.maximum.at(score, cell, total)
            best = np.flatnonzero(total == score[cell])
            inherited = first_length[origin[best]]
            last_piece[cell[best]], first_length[cell[best]] = piece[best], np.where(
                inherited, inherited, step + 1
            )

            extendable = np.flatnonzero((nodes > 0) & (sizes[rows] > step + 1))
            rows = rows[extendable]
            nodes = nodes[extendable]
            origins = origins[extendable]
        return _ViterbiPaths(bounds, last_piece, first_length, score)

    def _backtrace(
        self, chars: np.ndarray, split_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs and offsets of the segments between `split_points`, which no piece may cross."""
        paths = self._best_paths(chars, split_points[:-1], split_points[1:])
        piece_ending_at = np.full(len(chars), -1, np.int32)
        rows = np.arange(len(split_points) - 1)
        remaining = np.diff(split_points)
        while len(rows):
            piece = piece_ending_at[split_points[rows] + remaining - 1] = paths.last[
                paths.bounds[rows] + remaining
            ]
            remaining = remaining - self.lengths[piece]
            rows = rows[remaining > 0]
            remaining = remaining[remaining > 0]

        n_ids = (piece_ending_at >= 0).astype(int)
        is_unknown = piece_ending_at == self.unknown
        n_ids[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], chars[is_unknown], "right"
        )
        ids = np.repeat(piece_ending_at, n_ids)
        fallback_bytes = chars[is_unknown].tobytes().decode("utf-32-le").encode()
        ids[ids == self.unknown] = self.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return ids, sizes_to_offsets(n_ids)[split_points]

    def _starts_across(self, text: str, boundary: int) -> list[int]:
        """Return the possible start offsets of a piece containing the first character after `boundary`."""
        starts = range(max(boundary - self.longest + 1, 0), boundary)
        ends = range(boundary + 1, boundary + self.longest)
        return [
            boundary,
            *(
                start
                for start in starts
                if any(text[start:end] in self.ids for end in ends)
            ),
        ]

    def _lane_transfers(
        self, segments: Sequence[tuple[str, int, int]]
    ) -> list[list[TransferMatrix]]:
        """Split each (text, start, end) segment into consecutive lanes and return their transfer matrices."""
        lanes = [
            (text, lane_start, min(lane_start + _LANE_CHARS, end))
            for text, start, end in segments
            for lane_start in range(start, end, _LANE_CHARS)
        ]
        transfers = itertools.chain.from_iterable(
            map(self._transfers_of, itertools.batched(lanes, 2048))
        )
        return [
            [next(transfers) for _ in range(start, end, _LANE_CHARS)]
            for _, start, end in segments
        ]

    def _transfers_of(
        self, lanes: Sequence[tuple[str, int, int]]
    ) -> list[TransferMatrix]:
        """Compute each lane's transfer matrix with one forward pass per possible start of its first piece."""
        runs = [
            (lane_idx, start)
            for lane_idx, (text, lane_start, _) in enumerate(lanes)
            for start in self._starts_across(text, lane_start)
        ]
        run_texts = [
            lanes[lane_idx][0][start : lanes[lane_idx][2] + self.longest]
            for lane_idx, start in runs
        ]
        offsets = sizes_to_offsets(list(map(len, run_texts)))
        paths = self._best_paths(
            _to_code_points("".join(run_texts)), offsets[:-1], offsets[1:]
        )
        transfers: list[TransferMatrix] = [{} for _ in lanes]
        for (lane_idx, start), first_cell, end_cell in zip(
            runs, paths.bounds.tolist(), paths.bounds[1:].tolist()
        ):
            text, lane_start, lane_end = lanes[lane_idx]
            boundary_cell = first_cell + lane_end - start
            for n_after, piece in enumerate(
                paths.last[boundary_cell:end_cell].tolist()
            ):
                n_before = (
                    0 if lane_end == len(text) else self.lengths.item(piece) - n_after
                )
                n_after_start = (
                    start
                    + paths.first_length.item(boundary_cell + n_after)
                    - lane_start
                )
                if (
                    n_after_start > 0
                    and n_before >= 0
                    and (n_after or lane_end == len(text))
                ):
                    entry_state = (
                        (lane_start - start, n_after_start)
                        if lane_start
                        else _BOUNDARY_STATE
                    )
                    transfers[lane_idx][entry_state, (n_before, n_after)] = (
                        paths.score.item(boundary_cell - n_before)
                    )
        return transfers

    def transfers(self, chunks: Sequence[tuple[str, str, str]]) -> list[TransferMatrix]:
        """Return the transfer matrix of each preprocessed (left context, text, right context) chunk, up to a constant.

        Complete words inside a chunk add the same score to every entry, so they are skipped.
        """
        segments = []
        for left_context, text, right_context in chunks:
            word_starts = [match.start() for match in _WORD_START.finditer(text)] or [0]
            edge_text = text[: word_starts[0]] + text[word_starts[-1] :]
            segments.append(
                (
                    left_context + edge_text + right_context,
                    len(left_context),
                    len(left_context) + len(edge_text),
                )
            )
        return [
            functools.reduce(multiply, matrices)
            for matrices in self._lane_transfers(segments)
        ]

    def encode_prepared(self, texts: pa.Array) -> pa.ListArray:
        """Encode the output of `preprocess_text`. Pieces never span words, so each distinct word is encoded once."""
        data, bounds = from_binary_array(texts)
        is_word_boundary = np.zeros(len(data) + 1, bool)
        is_word_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_word_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_word_boundary)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        distinct_words = words.dictionary.cast(pa.string())

        sizes = pc.utf8_length(distinct_words).to_numpy()
        starts = sizes_to_offsets(sizes)
        long_indices = np.flatnonzero(sizes > _LANE_CHARS)
        transfers = self._lane_transfers(
            [
                (word, 0, len(word))
                for word in distinct_words.take(long_indices).to_pylist()
            ]
        )
        inner_splits = [
            start
            + _LANE_CHARS * np.arange(len(matrices))
            - compute_boundary_overhangs(matrices)[:-1]
            for start, matrices in zip(starts[long_indices], transfers)
        ]
        split_points = (
            np.union1d(starts, np.concatenate(inner_splits)) if inner_splits else starts
        )

        ids, id_bounds = self._backtrace(
            _to_code_points(from_binary_array(distinct_words)[0].tobytes().decode()),
            split_points,
        )
        ids, id_bounds = from_list_array(
            to_list_array(ids, id_bounds[np.searchsorted(split_points, starts)]).take(
                words.indices
            )
        )
        return to_list_array(ids, id_bounds[np.searchsorted(word_bounds, bounds)])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Preprocess complete texts and encode them into token IDs."""
        return self.encode_prepared(
            pa.array(
                [preprocess_text(text, True) for text in texts.to_pylist()], pa.string()
            )
        )

    def decode(
        self, ids: pa.ListArray, is_start: np.ndarray | bool = True
    ) -> list[str]:
        """Decode lists of token IDs, removing the leading space where `is_start`. Invalid UTF-8 becomes U+FFFD."""
        data, piece_bounds = from_binary_array(
            self.spellings.take(ids.flatten()).fill_null(b"")
        )
        bounds = piece_bounds[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        decoded = (
            data[start:end].tobytes().decode(errors="replace")
            for start, end in itertools.pairwise(bounds)
        )
        start_flags = np.broadcast_to(is_start, len(ids))
        return [
            text.removeprefix(" ") if at_start else text
            for text, at_start in zip(decoded, start_flags)
        ]


def preprocess_text(text: str, is_start: bool = False) -> str:
    """Replace SentencePiece space markers with spaces, and prepend a space to non-empty text if `is_start`."""
    return " " * (is_start and text != "") + text.replace(_SPACE_MARK, " ")


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
