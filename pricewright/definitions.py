"""Reference DuckDB queries that define each job's expected output.

Each `.sql` file is stored next to its job and is written for clarity, not for scale. Tests compare
job output against these queries. `{{name}}` inlines another file as a subquery, and
`{{name slot=table}}` also binds the `{{slot}}` placeholder in that file to `table`.
"""

import re
from functools import cache
from pathlib import Path

from pricewright.sources.schemas import SCHEMAS

_PLACEHOLDER = re.compile(r"\{\{(\w+)(?: (\w+)=(\w+))?\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def render_sql_definition(name: str, **bindings: str) -> str:
    """Render a SQL template as a self-contained query over views named after the input tables."""

    def expand_placeholder(match: re.Match) -> str:
        target, slot, table = match.groups()
        target = bindings.get(target, target)
        if target in SCHEMAS:
            return target
        return f"(\n{render_sql_definition(target, **bindings | ({slot: table} if slot else {}))}\n)"

    return _PLACEHOLDER.sub(
        expand_placeholder, _find_sql_files()[name].read_text(encoding="utf-8").strip()
    )
