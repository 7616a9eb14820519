"""DataFrame operators, grouped by platform and concern.

Some operators have a reference query next to their module (``<name>.sql``):
DuckDB SQL over the flat landed tables that states what the operator
returns, used by the test suite.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL file ``<name>.sql`` shipped beside the operators; ``$other$`` in it stands for another one."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$(\w+)\$", lambda m: f"({reference_sql(m[1])}\n)", text)


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
