"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<name>.sql`` file computes the result of the job of the same name
over the landed tables registered as views under their own names. A file can
build on another: ``/*name*/`` is replaced by the statement of ``name.sql``
(for example the clean respondent table). Tests run these statements with
DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SPLICE = re.compile(r"/\*([a-z_]+)\*/")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def load_sql(name: str) -> str:
    text = _strip_comments((SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
    return SPLICE.sub(lambda m: load_sql(m.group(1)), text).strip()


# Statements that only serve as building blocks of others.
BUILDING_BLOCKS = ("cube_cells",)


def reference_queries() -> dict[str, str]:
    """All reference statements by job name."""
    return {p.stem: load_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem not in BUILDING_BLOCKS}
