"""Reference query definitions in DuckDB SQL, used by the tests to verify the Spark jobs.

Each package stores its definitions in ``sql/<name>.sql``. They read exported tables through
views named after the export's files, and ``@name`` references the result of another definition.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def definition(name: str) -> str:
    """Load the named definition as a self-contained SQL statement."""
    paths = list(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"there are {len(paths)} definitions named {name}")
    return expand_sql_references(paths[0].read_text(encoding="utf-8"))


def expand_sql_references(sql: str) -> str:
    """Replace each ``@name`` with the referenced definition as a subquery."""
    return re.sub(r"@(\w+)", lambda match: f"(\n{definition(match[1])})", sql)
