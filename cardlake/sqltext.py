"""Reference DuckDB SQL that defines the expected result of each query in the tests.

Each statement is stored in the ``sql`` folder of its query's package. It can reference the shared definitions in
``cardlake/plans/sql`` as tables; the ones it depends on are prepended as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path
from types import ModuleType

_SHARED_SQL_DIR = Path(__file__).parent / "plans" / "sql"


def _collect_ctes(sql: str, ctes: dict[str, str]) -> None:
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        path = _SHARED_SQL_DIR / f"{name}.sql"
        if name not in ctes and path.exists():
            body = path.read_text(encoding="utf-8")
            _collect_ctes(body, ctes)
            ctes[name] = body


def sql_folder(module: ModuleType) -> Path:
    return Path(module.__file__).parent / "sql"


def build_expected_sql(module: ModuleType, query_name: str) -> str:
    """Build a self-contained reference statement for the function ``query_name`` in ``module``.

    The statement reads from views named after the raw tables.
    """
    body = (sql_folder(module) / f"{query_name}.sql").read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    _collect_ctes(body, ctes)
    ctes["result"] = body
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
        + "\nSELECT * FROM result"
    )
