"""DuckDB SQL reference implementations of the exact parts of the corpus jobs. Tests check each job against them."""

from importlib import resources


def load_query(name: str) -> str:
    """Load the SQL query that computes the result `name` from the tables of a data folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
