"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each ``<job>.sql`` file computes one job's result over the input tables,
registered as views under their table names, with the job's default
parameters.  Shared parts (the accepted facts, the merged forward rows, the
directory attributes) live in their own files and are pulled in with
``@include(name)``, which inserts the named file as a parenthesised subquery;
``@name`` markers inside a shared part take the values the including file
passes as ``@include(name, key=value, ...)``.  Tests run these files in
DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent
_INCLUDE = re.compile(r"@include\((\w+)((?:\s*,\s*\w+=[^,)]*)*)\)")
_FRAGMENTS = {"accepted_facts", "delivery_facts", "directory_attrs", "pending_ids",
              "engagement", "report_rows", "response_texts", "acceptable_landings"}


def load(name: str, **params: str) -> str:
    """The SQL of ``name`` with includes expanded and markers replaced."""
    text = (_DIR / f"{name}.sql").read_text()

    def expand(m: re.Match) -> str:
        args = dict(params)
        for part in filter(None, (p.strip() for p in m.group(2).split(","))):
            key, value = part.split("=", 1)
            args[key.strip()] = value.strip()
        return "(" + load(m.group(1), **args) + ")"

    text = _INCLUDE.sub(expand, text)
    for key, value in params.items():
        text = text.replace(f"@{key}", value)
    return text


def oracle_queries() -> dict[str, str]:
    """Job name to reference SQL, for every job that has one."""
    return {p.stem: load(p.stem) for p in sorted(_DIR.glob("*.sql"))
            if p.stem not in _FRAGMENTS}
