"""Reference SQL definitions of the tables and reports, used by the tests to validate the Spark jobs.

Each package stores its definitions in a `sql` directory, one file per result. The queries run on DuckDB against
views named after the archive tables and are written for readability rather than performance. A `${name}`
placeholder references another definition.
"""

import re
from functools import cache
from pathlib import Path


@cache
def definition(name: str) -> str:
    """Load the SQL definition for `name` with all placeholders expanded."""
    path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"there is no definition of {name}")
    return expand_sql(path.read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    """Replace each `${name}` placeholder in `sql` with the referenced definition as a subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{definition(match[1])})", sql)
