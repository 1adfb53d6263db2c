"""Load the DuckDB SQL reference implementation of each query.

Each ``<name>.sql`` file is stored next to the code it describes, and the tests compare their
results. A ``{{other}}`` placeholder expands to the contents of ``other.sql``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    sql = _find_sql_files()[name].read_text(encoding="utf-8").strip()
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_sql_definition(match[1]), sql)
