"""Reference SQL that defines the expected result of each query, for use in tests.

Each package keeps its statements in a ``sql`` directory next to the code. They run on DuckDB
against a snapshot's tables and favor simplicity over scalability. A statement can include another
by writing its name in double braces.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_spec_sql(name: str) -> str:
    """Load the SQL statement ``name`` and recursively expand its includes."""
    paths = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise KeyError(f"expected one statement named {name}, found {len(paths)}")
    sql = paths[0].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_spec_sql(match[1])})", sql)
