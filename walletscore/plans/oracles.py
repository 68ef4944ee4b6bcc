"""Oracle SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each statement reads the tables registered as views under their own names and
returns the same columns as the job of the same name. They serve as
independent checks of the Spark jobs. A file starting with
``-- after: a, b`` continues the WITH lists of the named shared files.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
# Shared step files; they are building blocks, not queries.
SHARED = ("clean_transactions", "wallet_base", "scoring_base", "scenario_base")


def _compose(name: str, texts: dict[str, str]) -> str:
    text = texts[name]
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- after:"):
        return text
    parts = [texts[p.strip()] for p in first[len("-- after:"):].split(",")]
    return "\n".join(parts + [text])


def _load() -> dict[str, str]:
    texts = {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
    return {name: _compose(name, texts) for name in texts if name not in SHARED}


ORACLES = _load()
