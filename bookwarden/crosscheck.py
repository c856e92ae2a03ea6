"""DuckDB reference queries for the jobs, stored alongside them as ``.sql`` files.

The queries favour clarity over scalability and share no code with the jobs. Tests compare the two, and analysts can
use the queries to verify a figure on an extract. They refer to tables by unqualified name.
"""

from __future__ import annotations

import re
from importlib.resources import files
from string import Template

_INCLUDE_PATTERN = re.compile(r"\{\{([\w/]+)(?: on ([\d-]+))?\}\}")


def render_sql(path: str, today: str = "2026-07-01", **params: str) -> str:
    """Render ``<path>.sql`` from this package, expanding ``$name`` placeholders and ``{{other/path}}`` includes.

    ``{{other/path on yyyy-mm-dd}}`` renders the included file with that date as ``$today``.
    """
    template = Template(
        files(__package__).joinpath(f"{path}.sql").read_text(encoding="utf-8")
    )
    sql = template.substitute(params, today=today)
    return _INCLUDE_PATTERN.sub(
        lambda match: f"\n{render_sql(match[1], match[2] or today)}", sql
    )
