"""End-to-end job tests on full tables, checked against reference SQL where available."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tamiz.llm import jobs
from tamiz.llm.sql import load_query
from tamiz.llm.tokenizer_files import resolve_tokenizer_file
from tests.comparing import assert_same_rows
from tests.llm.corpus import split_on_whitespace, to_sorted_tuples
from tests.llm.test_repeated_bytes import brute_force_repeated_bytes
from tests.llm.test_spelling_variants import brute_force_variant_groups, words_of


def run_reference_sql(query_name: str, data_dir: str, **parameters):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return conn.sql(load_query(query_name), params=parameters).to_arrow_table()


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (jobs.license_scan, "license_mentions"),
        (jobs.rule_verdicts, "rule_counts"),
        (jobs.benchmark_contamination, "benchmark_contamination"),
        (jobs.duplicate_groups, "duplicate_groups"),
        (jobs.infilling_examples, "infilling_examples"),
    ],
)
def test_job_matches_reference_sql(spark, corpus_dir, job, name):
    expected = run_reference_sql(name, corpus_dir)
    assert_same_rows(job(spark, corpus_dir).select(*expected.column_names), expected)


def test_language_models_hold_out_one_seventh_of_documents(spark, corpus_dir):
    doc_ids = pq.read_table(f"{corpus_dir}/documents.parquet")["doc_id"].to_pylist()
    expected = run_reference_sql(
        "word_frequency_scores",
        corpus_dir,
        held_out=[doc_id for doc_id in doc_ids if zlib.crc32(b"%d" % doc_id) % 7 == 2],
    )
    scores = jobs.language_model_scores(spark, corpus_dir).toArrow()
    assert_same_rows(scores.select(expected.column_names), expected)
    assert scores.to_pandas().query("held_out").perplexity.median() < 300


def test_attention_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, corpus_dir
):
    held_out = (
        jobs.language_model_scores(spark, corpus_dir)
        .where("held_out")
        .toArrow()
        .to_pandas()
    )
    assert held_out.score.between(1.2 * held_out.base_score, 0).all()
    assert held_out.score.sum() > held_out.base_score.sum()


def test_classifier_is_accurate_on_held_out_documents(spark, corpus_dir):
    labeled_df = jobs.quality_scores(spark, corpus_dir).join(
        jobs.read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        labeled_df.where("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.15


def test_page_texts_match_article_content(spark, corpus_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    extracted = jobs.page_texts(spark, corpus_dir).collect()
    assert {row.page_id: row.text for row in extracted} == {
        page["page_id"]: extract_article(page["html"]) for page in pages
    }
    assert all(row.n_chars == len(row.text) for row in extracted) and any(
        row.n_template_blocks for row in extracted
    )


def read_documents(data_dir: str) -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"] or "")
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]


def test_document_lengths_match_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_file("byte_bpe_50k.json"))
    sizes = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in read_documents(small_dir)
    ]
    for limit, options in ((512, {}), (sizes[0][2], {"max_tokens": sizes[0][2]})):
        lengths_df = jobs.document_lengths(spark, small_dir, **options)
        actual = to_sorted_tuples(
            lengths_df, "doc_id", "n_bytes", "n_tokens", "over_limit"
        )
        assert actual == to_sorted_tuples((*row, row[2] > limit) for row in sizes)


def test_piece_ids_match_tokenizer(spark, small_dir):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_file("piece_bpe_32k.model")
    )
    encoded = [
        (doc_id, text, tokenizer.encode(text))
        for doc_id, text in read_documents(small_dir)
    ]
    expected = [
        (doc_id, ids, tokenizer.decode(ids) == text) for doc_id, text, ids in encoded
    ]
    assert to_sorted_tuples(
        jobs.piece_ids(spark, small_dir), "doc_id", "ids", "round_trip"
    ) == to_sorted_tuples(expected)


def test_deduplicated_texts_share_no_long_ngrams_and_reference_earlier_sources(
    spark, corpus_dir
):
    original_texts = dict(read_documents(corpus_dir))
    ngram_counts = Counter()
    rows = jobs.texts_without_repeats(spark, corpus_dir).fillna("").collect()
    for row in rows:
        words = split_on_whitespace(row.text)
        ngram_counts.update(
            {" ".join(words[start : start + 50]) for start in range(len(words) - 49)}
        )
        assert row.n_removed_chars == len(original_texts[row.doc_id]) - len(row.text)
        assert (
            row.has_repeats
            == (row.text != original_texts[row.doc_id])
            == bool(row.source_ids)
        )
        assert all(source_id < row.doc_id for source_id in row.source_ids)
    assert len(rows) == len(original_texts) and max(ngram_counts.values()) == 1


def test_byte_deduplication_matches_brute_force(spark, small_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_repeated_bytes(
            read_documents(small_dir), 400
        )
    ]
    assert to_sorted_tuples(
        jobs.bytes_without_repeats(spark, small_dir).collect()
    ) == to_sorted_tuples(expected)


def test_spelling_groups_match_brute_force(spark, small_dir):
    expected = brute_force_variant_groups(words_of(read_documents(small_dir)))
    assert to_sorted_tuples(
        jobs.spelling_groups(spark, small_dir).collect()
    ) == to_sorted_tuples(expected)
