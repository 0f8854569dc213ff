"""Reference SQL (DuckDB dialect) stating what each query returns, for tests against the Spark jobs.

Each ``sql/<query>.sql`` file runs over the tables registered as views under
their own names (``card_transactions``, ``landing_lines``, ``holdout_scores``).
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, one entry per ``.sql`` file."""
    folder = resources.files("fraudlens.plans") / "sql"
    out: dict[str, str] = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
