"""Plain-SQL statements of what some jobs compute, for checking them.

Each ``sql/<name>.sql`` file states one model or mart in ordinary SQL over the
tables registered as views (``raw_records``, ``asset_mappings``, ...). A file
may use another as a subquery by writing ``{other_name}``. The statements are
written for an in-process SQL engine such as DuckDB and are used by the tests
as an independent statement of the expected rows.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_DIR = Path(__file__).with_name("sql")
_REF = re.compile(r"\{([a-z][a-z0-9_]*)\}")


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    """The statement for ``name`` with every ``{other}`` reference expanded."""
    text = (_DIR / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _REF.sub(lambda m: reference_sql(m.group(1)), body).strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))
