"""What the queries compute, stated once more in plain DuckDB SQL. The tests compare the two.

A file may use another as a table by naming it on a first line `-- uses: a, b`.
"""

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def _load_with_dependencies(name: str) -> dict[str, str]:
    text = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    first_line = text.partition("\n")[0]
    parts: dict[str, str] = {}
    if first_line.startswith(_DEPENDENCY_PREFIX):
        for used in first_line.removeprefix(_DEPENDENCY_PREFIX).split(","):
            parts |= _load_with_dependencies(used.strip())
    return {**parts, name: text}


def build_statement(name: str) -> str:
    """The SQL of this name as one statement over the input tables."""
    views = ",\n".join(
        f"{view} AS (\n{text})" for view, text in _load_with_dependencies(name).items()
    )
    return f"WITH {views}\nSELECT * FROM {name}"
