"""Reference SQL for jobs whose result SQL can state exactly.

Each ``<job>.sql`` file beside the jobs states in plain DuckDB SQL what the job returns,
over the raw tables registered as views under their table names. Shared steps live in
``<name>.cte.sql`` fragments and are pulled in with ``{{name}}``. Tests run a job and its
reference SQL over the same small tables and compare the results.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _expand(text: str, included: set[str]) -> str:
    """Replace each ``{{name}}`` by its fragment, including every fragment once."""
    def fragment(match: re.Match) -> str:
        name = match.group(1)
        if name in included:
            return "__already_included__"
        included.add(name)
        body = (_HERE / f"{name}.cte.sql").read_text()
        return _expand(body, included).strip()
    expanded = _INCLUDE.sub(fragment, text)
    return re.sub(r"__already_included__\s*,?\s*", "", expanded)


def expand_fragments(text: str) -> str:
    """Expand ``{{name}}`` includes of the shared fragments in any SQL text."""
    return _expand(text, set())


def reference_sql(job: str) -> str:
    """The reference SQL of ``job`` with its fragments expanded."""
    return _expand((_HERE / f"{job}.sql").read_text(), set())


def jobs_with_reference_sql() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.name.endswith(".cte.sql"))
