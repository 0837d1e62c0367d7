"""Reference DuckDB SQL that defines each query's result, independently of its Spark implementation.

The statements are stored in a ``sql`` directory next to the code they describe and read the input
tables as views. A ``${name}`` placeholder expands to the statement in ``name.sql``.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def statement_files() -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the SQL statement ``name``, recursively expanding the statements it references."""
    template = Template(statement_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: load_statement(ref) for ref in template.get_identifiers()}
    )
