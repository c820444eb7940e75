"""Reference SQL definitions of each job's output, used to validate results in DuckDB.

Each definition is a file in the `sql` directory next to the job's code. Dependencies on other
definitions are declared in comments of the form `-- uses: staged_messages, dim_models`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.*)\n", re.MULTILINE)


def load_sql_definition(name: str, extra_dirs: Iterable[Path] = ()) -> str:
    """Return definition `name` as one query over the source tables, with dependencies as CTEs.

    Searches this package and `extra_dirs` for SQL files.
    """
    files = {
        path.stem: path
        for root in (_PACKAGE_DIR, *extra_dirs)
        for path in root.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        body = files[cte_name].read_text(encoding="utf-8").strip()
        for line in _USES_PATTERN.findall(body):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, _USES_PATTERN.sub("", body))

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{body}\n)" for cte_name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
