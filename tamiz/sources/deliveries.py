"""Parsing of delivery files: JSON Lines with one review per line and the split given by the file name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions import strict_json
from tamiz.settings import SPLITS

LINE_FIELDS = {
    "review_id": "BIGINT",
    "text": "STRING",
    "label": "INT",
    "product_id": "BIGINT",
    "product_category": "STRING",
}
ACCEPTED_SCHEMA = "line_id BIGINT, review_id BIGINT, text STRING, label INT, split STRING, product_id BIGINT, product_category STRING"
QUARANTINE_SCHEMA = "line_id BIGINT, file_name STRING, line STRING, reason STRING"


def parse_delivery_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's parsed fields, split and rejection `reason` (null for valid lines)."""
    split_cases = " ".join(f"WHEN '{split}.jsonl' THEN '{split}'" for split in SPLITS)
    type_mismatch_cases = " ".join(
        f"WHEN {field} IS NULL AND {strict_json.is_present_sql(f'record.{field}')} THEN 'wrong_type_{field}'"
        for field in LINE_FIELDS
    )
    reason_sql = f"""
        CASE WHEN split IS NULL THEN 'stray_file'
             WHEN line IS NULL OR line = '' THEN 'empty_line'
             WHEN record IS NULL THEN 'not_a_json_object'
             {type_mismatch_cases}
             WHEN review_id IS NULL THEN 'missing_review_id' END"""
    return (
        strict_json.with_record(lines_df, "line", LINE_FIELDS)
        .selectExpr(
            "*",
            f"CASE substring_index(file_name, '/', -1) {split_cases} END AS split",
            *(
                f"{strict_json.cast_field_sql(field, data_type)} AS {field}"
                for field, data_type in LINE_FIELDS.items()
            ),
        )
        .withColumn("reason", F.expr(reason_sql))
        .drop("record", "long_strings")
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as review records, with values unchanged."""
    return parsed_df.filter("reason IS NULL").select(
        "line_id",
        "review_id",
        "text",
        "label",
        "split",
        "product_id",
        "product_category",
    )


def get_quarantined_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw invalid lines with their rejection reasons."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "line_id", "file_name", "line", "reason"
    )
