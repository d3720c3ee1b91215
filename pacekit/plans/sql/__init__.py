"""DuckDB reference SQL for the queries whose result plain SQL can state.

Each file computes the same rows as the query of the same name, over the input tables
registered as views under their own names.  The tests compare the two.  A file can contain
another one, written as its name in ``${...}``.
"""

from __future__ import annotations

import re
from importlib import resources


def load_sql(name: str) -> str:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\$\{(\w+)\}", lambda part: load_sql(part[1]), text)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
