"""Reference SQL queries for validating job results against a second engine.

Each job has an adjacent ``.sql`` file that computes its expected result in DuckDB SQL, written
for clarity rather than scale. The queries expect each feed as a view of the same name, and
``${name}`` expands to ``name.sql`` as a subquery. The jobs themselves do not use these queries.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")


def load_sql(name: str) -> str:
    """Load ``<name>.sql`` and expand its placeholders."""
    (path,) = _PACKAGE_DIR.glob(f"*/{name}.sql")
    return expand_placeholders(path.read_text(encoding="utf-8"))


def expand_placeholders(query: str) -> str:
    """Recursively replace each placeholder with the subquery it references."""
    return _PLACEHOLDER.sub(lambda match: f"(\n{load_sql(match[1])})", query)
