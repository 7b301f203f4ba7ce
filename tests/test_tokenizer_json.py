"""Exchanging the word index as tokenizer.json."""

import json
from collections import Counter
from pathlib import Path

import pytest

from tamiz.errors import InvalidInput, MissingArtifact
from tamiz.functions.text import NEURAL_FILTERS
from tamiz.plans import features, neural
from tamiz.sources import tokenizer_json
from tests import awkward_data
from tests.comparing import assert_same_rows, run_reference_sql, collect_rows

# Synthetic vocabulary, including words that resemble the file's JSON syntax.
WORDS = [
    "unk",
    "genial",
    "añadió",
    "😀",
    "a,b",
    ",",
    '"',
    "\\",
    '": 7',
    '"word_index": "',
    "}",
    "\r",
    "12",
]
WORDS += [f"palabra{n}" for n in range(400)]


def make_tokenizer_document(
    words: list[str] = WORDS, inner_json_options: dict | None = None, **overrides
) -> dict:
    word_index = {word: idx for idx, word in enumerate(words, start=1)}
    mappings = {
        "word_counts": dict.fromkeys(words, 3),
        "word_index": word_index,
        "index_word": dict(enumerate(words, 1)),
    }
    config = {
        "num_words": 5,
        "filters": NEURAL_FILTERS[::-1],
        "lower": True,
        "split": " ",
        "char_level": False,
    }
    config |= {"oov_token": "unk"} | {
        name: json.dumps(value, **inner_json_options or {})
        for name, value in mappings.items()
    }
    return {"class_name": "Tokenizer", "config": config | overrides}


@pytest.fixture
def file_with(tmp_path):
    def write_tokenizer_file(text: str) -> str:
        (tmp_path / "tokenizer.json").write_text(text, "utf-8", newline="")
        return f"{tmp_path}/tokenizer.json"

    return write_tokenizer_file


def test_export_writes_single_json_file_with_all_words_and_counts(
    spark, awkward_dir, out, configured
):
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        features.tokenizer_json_round_trip(spark, awkward_dir, out)
    (path,) = Path(out).glob("tokenizer/*/tokenizer.json")
    exported = json.loads(path.read_text("utf-8"))
    config = exported.pop("config")
    mappings = {
        name: json.loads(config.pop(name))
        for name in list(config)
        if name.startswith(("word_", "index_"))
    }

    tokens = [
        row
        for row in collect_rows(run_reference_sql("review_tokens", awkward_dir))
        if row["split"] == "train"
    ]
    word_index = {
        row["word"]: row["idx"]
        for row in collect_rows(run_reference_sql("token_index", awkward_dir))
    }
    doc_freqs = Counter(
        word for _, word in {(row["review_id"], row["word"]) for row in tokens}
    )
    assert exported == {"class_name": "Tokenizer"}
    assert mappings == {
        "word_index": word_index,
        "index_word": {str(idx): word for word, idx in word_index.items()},
        "word_counts": Counter(row["word"] for row in tokens),
        "word_docs": doc_freqs,
        "index_docs": {str(word_index[word]): n for word, n in doc_freqs.items()},
    }
    assert config == {
        "num_words": 10000,
        "oov_token": "<OOV>",
        "lower": True,
        "char_level": False,
        "split": " ",
        "filters": '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n',
        "document_count": run_reference_sql("prepared", awkward_dir)["split"]
        .to_pylist()
        .count("train"),
    }


@pytest.mark.parametrize(
    ("words", "inner", "outer"),
    [
        (WORDS, {}, {}),
        (
            WORDS,
            {"ensure_ascii": False, "separators": (",", ":")},
            {"indent": 2, "sort_keys": True},
        ),
        (
            WORDS,
            {"indent": 1, "sort_keys": True},
            {"ensure_ascii": False, "separators": (",", ":")},
        ),
        (WORDS[:1], {}, {}),
    ],
    ids=["plain", "compact_inside", "indented_inside", "one_word"],
)
def test_external_file_is_parsed_correctly_across_partitions(
    spark, file_with, configured, words, inner, outer
):
    with configured({"spark.sql.files.maxPartitionBytes": "4000"}):
        tokenizer = tokenizer_json.read(
            spark, file_with(json.dumps(make_tokenizer_document(words, inner), **outer))
        )
    assert [word for word, _ in tokenizer.words.orderBy("idx").collect()] == words
    assert tokenizer.max_vocab_size == 5
    assert len(words) == 1 or tokenizer.words.rdd.getNumPartitions() > 4


def test_submissions_are_encoded_using_only_the_imported_tokenizer(
    spark, file_with, data_with
):
    submissions = [
        (1, "Genial, AÑADIÓ palabra7 <b>nueva</b> 😀"),
        (2, None),
        (3, "genial " * 40),
    ]
    other_fields = awkward_data.submissions()[0][2:]
    data_dir = data_with(
        reviews_raw=[], submissions=[(*row, *other_fields) for row in submissions * 2]
    )
    encoded_df = features.import_tokenizer_json(
        spark, data_dir, file_with(json.dumps(make_tokenizer_document())), max_length=8
    )
    assert sorted(encoded_df.collect()) == [
        (1, [2, 3, 1, 1, 1, 1, 4, 0], 7, 3),
        (2, [0] * 8, 0, 0),
        (3, [2] * 8, 40, 0),
    ]
    full_vocab_df = features.import_tokenizer_json(
        spark, data_dir, file_with(json.dumps(make_tokenizer_document(num_words=None)))
    )
    assert min(full_vocab_df.collect()).ids[2] == WORDS.index("palabra7") + 1


def test_gru_predictions_use_the_imported_word_index(
    spark, awkward_dir, file_with, out
):
    baseline = neural.gru_predictions(spark, awkward_dir).toArrow()
    features.tokenizer_json_round_trip(spark, awkward_dir, out)
    features.import_tokenizer_json(
        spark,
        awkward_dir,
        str(*Path(out).glob("*/*/tokenizer.json")),
        out,
        max_length=72,
    )
    assert_same_rows(
        neural.gru_predictions(spark, awkward_dir, index_dir=out), baseline
    )
    features.import_tokenizer_json(
        spark, awkward_dir, file_with(json.dumps(make_tokenizer_document())), out
    )
    with pytest.raises(AssertionError):
        assert_same_rows(
            neural.gru_predictions(spark, awkward_dir, index_dir=out), baseline
        )


# Deliberately invalid documents, keyed by the expected error message.
INVALID_DOCUMENTS = {
    "is cut off": json.dumps(make_tokenizer_document())[:-9000],
    "is not JSON": "",
    "with word_index": json.dumps(make_tokenizer_document(word_index=None)),
    "not a Tokenizer": json.dumps(make_tokenizer_document() | {"class_name": "Other"}),
    "its lower, char_level, split": json.dumps(
        make_tokenizer_document(lower=False, char_level=True, split="|")
    ),
    "its filters, oov_token, num_words": json.dumps(
        make_tokenizer_document(filters="", oov_token=None, num_words="9")
    ),
    "not a JSON object": json.dumps(
        make_tokenizer_document(word_index='{"unk": 1, "a": 2, "b": ')
    ),
    "without gaps": json.dumps(
        make_tokenizer_document(word_index='{"unk": 1, "a": 2, "b": 2, "c": 4}')
    ),
    "oov_token first": json.dumps(make_tokenizer_document(oov_token="genial")),
}


@pytest.mark.parametrize("reason", INVALID_DOCUMENTS)
def test_invalid_file_is_rejected_without_writing_output(
    spark, awkward_dir, file_with, out, reason
):
    with pytest.raises(InvalidInput, match=reason):
        features.import_tokenizer_json(
            spark, awkward_dir, file_with(INVALID_DOCUMENTS[reason]), out
        )
    assert not Path(out).exists()


def test_missing_file_raises_missing_artifact_error(spark, out):
    with pytest.raises(MissingArtifact, match="does not exist"):
        tokenizer_json.read(spark, f"{out}/tokenizer.json")
