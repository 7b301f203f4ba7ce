"""Strict JSON parsing that rejects type coercion and trailing content.

On its own, `from_json` coerces the number 5 into a string field and accepts `{"a": 1} garbage`. This
module parses fields as variants, which preserve their JSON type, and casts them only if that type matches.

Spark's parser also rejects valid JSON that exceeds its limits on nesting depth, string length or number
length. Long texts that it rejects are therefore reparsed by a Python fallback without those limits.
"""

import json
import re
from collections.abc import Collection
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A text must be longer than this to exceed any of Spark's parser limits.
_MIN_OVERSIZED_LENGTH = 1000
# Values nested deeper than this are validated and then discarded.
_MAX_RETAINED_DEPTH = 8
_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[\[\]{}])', re.DOTALL)

# For each SQL type, a regex matching the variant types that may be cast to it.
_JSON_TYPES = {
    "STRING": "STRING",
    "INT": "BIGINT",
    "BIGINT": "BIGINT",
    "DOUBLE": "BIGINT|DOUBLE|DECIMAL.*",
    "ARRAY<ARRAY<BIGINT>>": "ARRAY<(VOID|ARRAY<(VOID|BIGINT)>)>",
}


def _parse_json_object(text: str, fields: Collection[str]) -> Column:
    """Parse `fields` into a struct of variants, or null unless the text is exactly one JSON object.

    The text is wrapped in an array that ends with a sentinel holding the text's hash. The sentinel
    is the second element only if the text is a single complete value. The result is a single-row
    generator, which stops Spark from inlining the parse into every downstream filter.
    """
    schema = ", ".join(f"{field}: VARIANT" for field in fields)
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"__seal":'), sentinel.cast("string"), F.lit("}]")
    )
    parsed = F.from_json(
        wrapped, f"ARRAY<STRUCT<{schema}, __seal: BIGINT>>", _STRICT_JSON_OPTIONS
    )

    def unwrap_if_valid(pair: Column) -> Column:
        return F.when(
            F.get(pair, 1)["__seal"] == sentinel, F.get(pair, 0).dropFields("__seal")
        )

    return F.explode(F.transform(F.array(parsed), unwrap_if_valid))


def _loads_strict(text: str) -> Any:
    """Parse standard JSON, using `int` to reject NaN and Infinity. Integers far beyond 64 bits become floats."""
    return json.loads(
        text,
        parse_constant=int,
        parse_int=lambda digits: (int if len(digits) < 40 else float)(digits),
    )


def _loads_iterative(text: str) -> Any:
    """Parse JSON with an explicit stack, innermost values first, to avoid deep recursion."""
    stack: list[list[str]] = [[]]
    for token in _STRING_OR_BRACKET.split(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            value = "".join(stack.pop())
            if len(stack) > _MAX_RETAINED_DEPTH:
                _loads_strict(value)
                value = "[]"
            stack[-1].append(value)
    (root_tokens,) = stack
    return _loads_strict("".join(root_tokens))


def _parse_with_fallback(text: str, fields: Collection[str]) -> dict | None:
    """Parse a JSON object in Python, returning None if the text is not a valid object.

    `texts` holds each field serialised as JSON. String fields are left empty there to keep them
    short, and their values are returned separately in `strings`.
    """
    try:
        document = _loads_iterative(text)
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    strings = {
        field: value
        for field in fields
        if isinstance(value := document.get(field), str)
    }
    return {
        "texts": {
            field: json.dumps("" if field in strings else document.get(field))
            for field in fields
        },
        "strings": {
            field: value.encode(errors="replace") for field, value in strings.items()
        },
    }


def with_record(rows: DataFrame, text: str, fields: Collection[str]) -> DataFrame:
    """Parse the `text` column into `record`, a struct of variants that is null unless the text is one JSON object.

    For rows parsed by the Python fallback, string fields are empty in `record` and their full values
    are in the `long_strings` map.
    """

    @F.arrow_udf("struct<texts: map<string, string>, strings: map<string, string>>")
    def fallback_udf(texts: pa.Array) -> pa.Array:
        arrow_type = pa.struct(
            dict.fromkeys(("texts", "strings"), pa.map_(pa.string(), pa.string()))
        )
        return pa.array(
            [text and _parse_with_fallback(text, fields) for text in texts.to_pylist()],
            arrow_type,
        )

    rejected_text = F.expr(
        f"if(record IS NULL AND length({text}) > {_MIN_OVERSIZED_LENGTH}, {text}, NULL)"
    )
    # Values that cannot be stored as a variant become `false`, which fails the type check for every field.
    variants = (
        f"coalesce(try_parse_json(again.texts['{field}']), false::VARIANT) AS {field}"
        for field in fields
    )
    record = F.expr(f"if(again IS NULL, record, struct({', '.join(variants)}))")
    return (
        rows.withColumn("record", _parse_json_object(text, fields))
        # Marked nondeterministic only to stop Spark from re-evaluating the UDF in every downstream filter.
        .withColumn("again", fallback_udf.asNondeterministic()(rejected_text))
        .withColumns({"record": record, "long_strings": F.col("again.strings")})
        .drop("again")
    )


def cast_field_sql(name: str, sql_type: str) -> str:
    """Return SQL that casts a field parsed by `with_record`, following the rules of `cast_variant_sql`."""
    value = cast_variant_sql(f"record.{name}", sql_type)
    return (
        f"coalesce(long_strings['{name}'], {value})" if sql_type == "STRING" else value
    )


def cast_variant_sql(variant: str, sql_type: str) -> str:
    """Return SQL that casts a variant to `sql_type`, yielding null on a JSON type mismatch or out-of-range value."""
    type_matches = f"schema_of_variant({variant}) RLIKE '^({_JSON_TYPES[sql_type]})$'"
    return f"CASE WHEN {type_matches} THEN try_cast({variant} AS {sql_type}) END"


def is_present_sql(variant: str) -> str:
    """Return SQL that checks whether the field is present and not JSON null."""
    return f"({variant} IS NOT NULL AND NOT is_variant_null({variant}))"
