"""SQL builders for reports with a fixed set of rows, such as one per class.

Each row is a mapping from column name to SQL expression. The expressions may be aggregates, so all
rows are computed in a single pass, and each row is emitted even if no input matches it.
"""

from collections.abc import Iterable, Mapping

Record = Mapping[str, str | int]


def struct_array_sql(records: Iterable[Record]) -> str:
    """Return SQL for an array with one struct per record."""
    field_lists = (
        ", ".join(f"{value} AS {name}" for name, value in record.items())
        for record in records
    )
    return (
        "array("
        + ", ".join(f"struct({field_list})" for field_list in field_lists)
        + ")"
    )


def inline_records_sql(records: Iterable[Record]) -> str:
    """Return SQL for a generator that emits one row per record."""
    return f"inline({struct_array_sql(records)})"
