"""Plain SQL stating what the warehouse queries return, as a check on the Spark plans.

Each ``NAME.sql`` states in plain SQL over the raw tables what the Spark job
of the same name returns. A file may build on other queries, named on its
``-- uses:`` line; :func:`sql_text` inlines them as common table
expressions, so the result runs on its own over tables registered under
their raw names.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


@cache
def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _dependencies(name: str) -> list[str]:
    match = _USES.search(_text(name))
    return [d.strip() for d in match.group(1).split(",")] if match else []


def sql_text(name: str) -> str:
    """The self-contained SQL of one query, dependencies inlined in dependency order."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _dependencies(n):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _strip_comments(_text(name))
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_strip_comments(_text(dep))}\n)" for dep in order)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def _strip_comments(sql: str) -> str:
    lines = [ln for ln in sql.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")
