"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each definition specifies a query's expected result, and the tests validate the Spark jobs against
it. Definitions live in the ``sql`` directory next to the query code and read the tables of a data
directory as views. A ``{{name}}`` placeholder references the result of another definition.
"""

import re
from functools import cache
from pathlib import Path


@cache
def definition_files() -> dict[str, Path]:
    """Return the paths of all SQL definitions, keyed by name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_sql_definition(name: str) -> str:
    """Return a self-contained ``SELECT`` with referenced definitions inlined as subqueries."""
    sql = definition_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
