"""Tests that token counts and piece IDs match the reference tokenizer libraries, regardless of chunk boundaries."""

import functools
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tamiz.errors import MissingArtifact
from tamiz.llm import jobs, piece_encoding
from tamiz.llm.kernels.pieces import compute_boundary_overhangs, preprocess_text
from tamiz.llm.kernels.transducers import CountingTransducer
from tamiz.llm.token_counts import count_tokens
from tamiz.llm.tokenizer_files import resolve_tokenizer_file
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose, table, to_sorted_tuples

FRAGMENTS = [*"'' \n\t\xa0\x1c\x85s1٣.!é漢\U0001f9ff▁", "'ll", "'re", "the", "ing"]
FRAGMENTS += [" " * 19, "-" * 37, "<|endoftext|>", "<s>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=60).map(
    "".join
)
ADVERSARIAL_ROWS = [
    *EDGE_CASE_ROWS[:-2],
    *(
        (seed, "".join(random.Random(seed).choices(FRAGMENTS, k=150)))
        for seed in range(20)
    ),
    *enumerate(
        [
            "a" * 1001,
            " " * 777,
            "=" * 999,
            "漢字" * 300,
            generate_prose(1, 300).replace(" ", ""),
            "y" * 74,
        ],
        start=100,
    ),
]


@functools.cache
def counters() -> tuple[CountingTransducer, Tokenizer]:
    path = resolve_tokenizer_file("byte_bpe_50k.json")
    return CountingTransducer(path), Tokenizer.from_file(path)


@functools.cache
def encoders() -> tuple:
    return jobs.load_piece_model(), sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_file("piece_bpe_32k.model")
    )


def n_tokens(text: str | None) -> int:
    return len(counters()[1].encode(text or "", add_special_tokens=False).ids)


def split_into_chunks(text: str, size: int, margin: int) -> list[tuple[str, str, str]]:
    starts = range(0, len(text), size)
    return [
        (
            text[max(pos - margin, 0) : pos],
            text[pos : pos + size],
            text[pos + size :][:margin],
        )
        for pos in starts
    ]


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_transducer_token_counts_match_reference(texts):
    assert counters()[0].count(pa.array(texts)).tolist() == list(map(n_tokens, texts))


@settings(deadline=None)
@given(TEXTS.filter(bool), st.integers(1, 40))
def test_composed_state_maps_match_full_text_token_count(text, size):
    transducer = counters()[0]
    state_maps = [
        transducer.state_map(*chunk)
        for chunk in split_into_chunks(text, size, transducer.margin)
    ]
    assert (
        transducer.running_counts(state_maps)[-1]
        == functools.reduce(transducer.compose, state_maps).emitted
        == n_tokens(text)
    )


@pytest.mark.parametrize(
    ("rows", "chunk_chars"),
    [(ADVERSARIAL_ROWS, 37), (EDGE_CASE_ROWS, 2**16), ([], 2**16)],
)
def test_document_token_counts_match_reference(spark, rows, chunk_chars):
    counts_df = count_tokens(table(spark, rows), counters()[0], chunk_chars)
    expected = to_sorted_tuples(
        (doc_id, len((text or "").encode()), n_tokens(text)) for doc_id, text in rows
    )
    assert to_sorted_tuples(counts_df, "doc_id", "n_bytes", "n_tokens") == expected


def test_raises_on_unsupported_tokenizer_or_missing_file(tmp_path):
    with pytest.raises(ValueError, match="byte-level BPE"):
        CountingTransducer(resolve_tokenizer_file("word_bpe_49k.json"))
    with pytest.raises(MissingArtifact):
        jobs.load_piece_model(str(tmp_path))


@settings(deadline=None, max_examples=50)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_best_path_encoding_matches_reference(texts):
    model, reference = encoders()
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert model.decode(ids) == [text.replace("▁", " ") for text in texts]


@settings(deadline=None, max_examples=50)
@given(TEXTS.filter(bool), st.integers(32, 120))
def test_scan_splits_only_at_piece_boundaries(text, size):
    model, text = encoders()[0], preprocess_text(text, is_start=True)
    overhangs = compute_boundary_overhangs(
        model.transfers(split_into_chunks(text, size, model.longest))
    )
    boundaries = [
        min(size * i, len(text)) - overhang for i, overhang in enumerate(overhangs)
    ]
    spans = pa.array(
        [text[start:end] for start, end in zip(boundaries, boundaries[1:])]
    )
    assert model.encode_prepared(spans).flatten().to_pylist() == encoders()[1].encode(
        text[1:]
    )


@pytest.mark.parametrize(
    ("rows", "chunk_chars"),
    [(ADVERSARIAL_ROWS, 37), (EDGE_CASE_ROWS, 2**16), ([], 2**16)],
)
def test_document_encoding_matches_reference_and_round_trips(spark, rows, chunk_chars):
    model, reference = encoders()
    rows, encoded_df = [(n, text or "") for n, text in rows], piece_encoding.encode(
        table(spark, rows), model, chunk_chars
    )
    encoded_df = spark.createDataFrame(encoded_df.toArrow())
    expected = to_sorted_tuples(
        (doc_id, reference.encode(text), "▁" not in text) for doc_id, text in rows
    )
    assert to_sorted_tuples(encoded_df, "doc_id", "ids", "round_trip") == expected
    decoded = to_sorted_tuples(
        piece_encoding.decode(encoded_df, model), "doc_id", "text"
    )
    assert decoded == to_sorted_tuples(
        (doc_id, text.replace("▁", " ")) for doc_id, text in rows
    )


def test_decode_handles_nulls_control_ids_and_invalid_utf8():
    model, reference = encoders()
    hello_ids = reference.encode("Hello")
    lead_byte_id = reference.piece_to_id("<0xE2>")
    ids = pa.array(
        [None, [], [1, *hello_ids, None, 2], [lead_byte_id]], pa.list_(pa.int32())
    )
    assert model.decode(ids) == ["", "", "Hello", "�"]
