import csv
import json
import random
from pathlib import Path

import pytest

from tamiz.cluster import create_small_dataframe
from tamiz.errors import InvalidInput, MissingArtifact
from tamiz.kernels.gru import Gru
from tamiz.sources import deliveries, external, files, metric_files, word_vectors
from tamiz.sources.csv_files import read_csv, write_csv
from tamiz.sources.tables import SCHEMAS, Tables
from tamiz.sources.tensors import collect_tensors
from tamiz.sources.versions import Versions, publish_table
from tests import awkward_data


def test_csv_round_trip_preserves_special_characters(spark, out):
    rng = random.Random(0)
    fragments = [
        *',"\\\r\n\0\x1f \t#a😀\ufeff\x85\u2028',
        "\r\n",
        "\\N",
        '""',
        "NA",
        "null",
    ]
    values = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(3000)),
    ]
    rows = [(i, *rng.choices(values, [300] + [1] * 3000, k=3)) for i in range(5000)]
    df = create_small_dataframe(
        spark, rows, "id BIGINT, first STRING, middle STRING, last STRING"
    )
    write_csv(df, out)
    assert sorted(map(tuple, read_csv(spark, df.schema, out).collect())) == rows


def test_line_must_be_a_single_strict_json_object(spark):
    # Synthetic, deliberately malformed lines.
    invalid_lines = [
        '{"review_id": 1}]',
        '{"review_id": 1}{"review_id": 2}',
        '{"review_id": 1},{"__seal": 2}]',
        '{"review_id": 1,}',
        '{"review_id": 01}',
        '{"review_id": 1e2}',
        '{"review_id": 1, "other": NaN}',
        '{"review_id": 1, "text": "raw\ttab"}',
        '{"review_id": 1, "label": ""}',
        '{"Review_id": 1}',
        '[{"review_id": 1}]',
    ]
    valid_lines = {
        ' {"review_id": -9223372036854775808} \r': (-(2**63), None),
        '{"review_id": 1, "review_id": 2, "other": {"a": 1, "a": 2}}': (2, None),
        '{"te\\u0078t": "\\ud83d\\ude00\\n", "review_id": 3}': (3, "😀\n"),
        '{"review_id": 4, "text": "null", "__seal": "x"}': (4, "null"),
    }
    lines_df = create_small_dataframe(
        spark,
        [(0, "train.jsonl", line) for line in [*invalid_lines, *valid_lines]],
        SCHEMAS["delivery_lines"],
    )
    parsed = (
        deliveries.parse_delivery_lines(lines_df).filter("reason IS NULL").collect()
    )
    assert {row.line: (row.review_id, row.text) for row in parsed} == valid_lines


def test_malformed_vector_line_count_excludes_header(spark, awkward_dir):
    lines_df = Tables(spark, awkward_dir).read("word_vector_lines")
    assert (
        word_vectors.count_malformed_lines(word_vectors.parse_vector_lines(lines_df))
        == 12
    )
    assert (
        word_vectors.count_malformed_lines(
            word_vectors.parse_vector_lines(lines_df.filter("line_no > 0"))
        )
        == 12
    )


@pytest.mark.parametrize(
    ("output_bias", "complaint"),
    [
        ([], "lacks the tensor output_bias"),
        ([("output_bias", 3, 1, [0.0] * 3)], "should hold 1 x 3"),
        ([("output_bias", 1, 3, [0.0] * 4)], "should hold 1 x 3"),
        ([("output_bias", 1, 3, [0.0, None, 0.0])], "not finite"),
    ],
)
def test_invalid_network_weights_are_rejected(spark, output_bias, complaint):
    weights_df = create_small_dataframe(
        spark,
        awkward_data.network_weights()[:-1] + output_bias,
        SCHEMAS["network_weights"],
    )
    with pytest.raises(InvalidInput, match=complaint):
        collect_tensors(weights_df, Gru(skip_padding=False).shapes(300))


def test_publish_exposes_only_committed_versions_and_preserves_existing_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    versions = Versions(spark, str(tmp_path))
    with pytest.raises(MissingArtifact):
        versions.latest()
    first_df = publish_table(spark.range(3), versions.folder)
    with pytest.raises(KeyboardInterrupt), versions.publish() as uncommitted_dir:
        spark.range(4).write.parquet(uncommitted_dir)
        raise KeyboardInterrupt
    assert spark.read.parquet(versions.latest()).count() == 3
    publish_table(spark.range(5), versions.folder)
    assert (
        first_df.count(),
        spark.read.parquet(versions.latest()).count(),
        len(versions.all()),
    ) == (3, 5, 2)
    assert (tmp_path / "notes.txt").exists()


def test_json_is_written_as_unescaped_utf8(spark, out):
    files.write_json(spark, out, {"topic_0": "Envío"})
    assert "Envío" in Path(out).read_text("utf-8")
    assert external.topic_names_file(spark, out).collect() == [("topic_0", "Envío")]


def test_line_ids_follow_file_order_across_files_and_partitions(
    spark, tmp_path, configured
):
    expected = []
    for name in ("first/test.jsonl", "first/train.jsonl", "second/train.jsonl"):
        lines = [json.dumps({"review_id": len(expected) + i}) for i in range(700)]
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines))
        expected += [(name, line) for line in lines]
    with configured({"spark.sql.files.maxPartitionBytes": "3000"}):
        rows = external.delivery_files(spark, str(tmp_path)).collect()
    assert len({row.line_id for row in rows}) == len(expected)
    assert [row[1:] for row in sorted(rows)] == expected


def test_external_processed_csv_is_converted_to_raw_reviews_schema(spark, out):
    with open(out, "w", newline="", encoding="utf-8") as file:
        rows = [
            ("record_id", "split", "text_raw", "label_original"),
            ("r0", "train", 'dos\n"líneas"', 5),
            ("r1", "test", "NA", "x"),
        ]
        csv.writer(file).writerows(rows)
    reviews_df = external.reviews_csv(spark, out, lowest_label=1)
    assert (
        reviews_df.dtypes
        == create_small_dataframe(spark, [], SCHEMAS["reviews_raw"]).dtypes
    )
    assert reviews_df.collect() == [
        (0, 'dos\n"líneas"', 4, "train", None, None),
        (1, "NA", None, "test", None, None),
    ]


def test_metric_files_round_trip_as_usable_run(spark, out):
    metric_files.write_metric_file(
        spark,
        f"{out}/run_1",
        {"model": "GRU", "f1_macro": 0.5, "f1_per_class": {"NEUTRO": 0.25}},
    )
    row = metric_files.parse_metric_files(external.run_folders(spark, out)).first()
    assert (row.run_name, row.model, row.usable, row.f1_neutro) == (
        "run_1",
        "GRU",
        True,
        0.25,
    )


def test_large_or_deeply_nested_lines_are_accepted_only_if_valid(spark):
    nested_json = "[" * 50_000 + '{"a": "]"}' + "]" * 50_000
    long_number = "9" * 5000
    expected_reasons = {
        json.dumps({"review_id": 1, "label": 2, "text": "ñ" + "a" * 21_000_000}): None,
        f'{{"review_id": 1, "extra": {nested_json}, "label": 2, "text": "\\u00f1"}}': None,
        f'{{"review_id": 1, "extra": {long_number}, "label": 2, "text": "ñ", "product_id": null}}': None,
        f'{{"review_id": 1, "text": {nested_json}}}': "wrong_type_text",
        f'{{"review_id": {long_number}}}': "wrong_type_review_id",
        f'{{"review_id": "1", "extra": {nested_json}}}': "wrong_type_review_id",
        f'{{"review_id": 1, "extra": {nested_json}}} more': "not_a_json_object",
        f'{{"review_id": 1, "extra": {nested_json.replace(":", "")}}}': "not_a_json_object",
        f'{{"review_id": 1, "extra": [NaN, {long_number}]}}': "not_a_json_object",
        f'{{"review_id": 1, "extra": {nested_json[:-1]}}}': "not_a_json_object",
        nested_json: "not_a_json_object",
    }
    lines_df = create_small_dataframe(
        spark,
        [(n, "train.jsonl", line) for n, line in enumerate(expected_reasons)],
        SCHEMAS["delivery_lines"],
    )
    columns = (
        "line_id",
        "reason",
        "review_id",
        "label",
        "left(text, 1)",
        "length(text)",
    )
    parsed = sorted(
        deliveries.parse_delivery_lines(lines_df).selectExpr(*columns).collect()
    )
    assert [row.reason for row in parsed] == list(expected_reasons.values())
    assert [row[2:] for row in parsed[:3]] == [
        (1, 2, "ñ", 21_000_001),
        (1, 2, "ñ", 1),
        (1, 2, "ñ", 1),
    ]
