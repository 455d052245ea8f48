"""Reference SQL for the named queries, kept as ``.sql`` files in ``plans/sql``.

Each ``<query>.sql`` states the query's result in plain SQL over the platform's tables
registered as views under their own names (``ratings``, ``raters``, ``movies`` ...). It is an
independent restatement used to test the Spark implementation (tests run it on DuckDB).

Shared steps live in fragment files whose names start with ``_`` (``_joined.sql`` defines the
joined analysis table, for instance). A query file names the fragments it builds on in a first
line ``-- with: joined, features``; each fragment is a list of ``name AS (...)`` common table
expressions, and the loader prefixes them, in order, to the query's own ``WITH`` list.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGE = "cinerate.plans.sql"


def _read(name: str) -> str:
    return resources.files(SQL_PACKAGE).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _needs(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- with:"):
        return [n.strip() for n in first[len("-- with:"):].split(",") if n.strip()]
    return []


def _fragments(names: list[str], seen: list[str]) -> list[str]:
    for name in names:
        if name in seen:
            continue
        _fragments(_needs(_read(f"_{name}")), seen)
        seen.append(name)
    return seen


def _strip_header(text: str) -> str:
    lines = text.strip().splitlines()
    if lines and lines[0].startswith("-- with:"):
        lines = lines[1:]
    return "\n".join(lines).strip().rstrip(";")


def reference_sql(query: str) -> str:
    """The full SQL text for ``query``, with its fragments prefixed as CTEs."""
    text = _read(query)
    names = _fragments(_needs(text), [])
    body = _strip_header(text)
    if not names:
        return body
    ctes = ",\n".join(_strip_header(_read(f"_{n}")) for n in names)
    head = body.lstrip()
    if head[:4].upper() == "WITH":
        return f"WITH {ctes},\n{head[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def all_reference_sql() -> dict[str, str]:
    """Every query that has a reference statement, by name."""
    out = {}
    for entry in sorted(resources.files(SQL_PACKAGE).iterdir(), key=lambda p: p.name):
        name = entry.name
        if name.endswith(".sql") and not name.startswith("_"):
            out[name[:-4]] = reference_sql(name[:-4])
    return out
