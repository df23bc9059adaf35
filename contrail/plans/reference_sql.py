"""Reference SQL (DuckDB dialect) stating what each query returns, for checking the Spark jobs.

Each query has its own file under sql/queries; its first line may name shared
CTE fragments (sql/fragments) that it builds on.  Statements run over the
source tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent / "sql"


def statement(name: str) -> str:
    """The complete statement for one query."""
    text = (_ROOT / "queries" / f"{name}.sql").read_text()
    first, _, body = text.partition("\n")
    if not first.startswith("-- with:"):
        return text
    parts = [(_ROOT / "fragments" / f"{f}.sql").read_text().strip() for f in first[len("-- with:"):].split()]
    ctes = ",\n".join("\n".join(l for l in p.splitlines() if not l.startswith("--")) for p in parts)
    return f"WITH {ctes}\n{body}"


def all_statements() -> dict[str, str]:
    return {p.stem: statement(p.stem) for p in sorted((_ROOT / "queries").glob("*.sql"))}
