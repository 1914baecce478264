"""Reference SQL of the jobs, for testing them against an independent engine.

``sql/<job>.sql`` states, in plain SQL over the input tables (registered as
views under their table names), what the job of the same name returns.  Only
jobs whose result SQL can state exactly have a file: jobs that parse URLs or
reply JSON, draw codes, or write free-form pages are tested by other means.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    folder = resources.files("linkstats.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
