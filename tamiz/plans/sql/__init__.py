"""Reference implementations of the jobs in DuckDB SQL. The tests compare each job's output with its query.

Each file is named after the result it computes. It references input tables by name, and can reference other
queries by declaring them as dependencies on its first line, as in `-- uses: prepared, classic_text`.
"""

from importlib import resources

_USES_PREFIX = "-- uses:"


def _read_sql_source(name: str) -> tuple[list[str], str]:
    source = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    first_line, _, body = source.partition("\n")
    if not first_line.startswith(_USES_PREFIX):
        return [], source
    return first_line.removeprefix(_USES_PREFIX).replace(",", " ").split(), body


def _resolve_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    if name not in resolved:
        dependencies, body = _read_sql_source(name)
        for dependency in dependencies:
            _resolve_dependencies(dependency, resolved)
        resolved[name] = body
    return resolved


def build_query(name: str) -> str:
    """Build a self-contained query for `name`, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body})"
        for cte_name, body in _resolve_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def names() -> list[str]:
    """Return the sorted names of all available queries."""
    filenames = (path.name for path in resources.files(__name__).iterdir())
    return sorted(
        filename.removesuffix(".sql")
        for filename in filenames
        if filename.endswith(".sql")
    )
