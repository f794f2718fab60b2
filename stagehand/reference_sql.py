"""Independent SQL statements of what some jobs return, for checking them with DuckDB.

Each ``<name>.sql`` file sits beside the module that computes ``name``.  The
SQL reads the base and request tables as views under their own names.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("stagehand.operators", "stagehand.plans", "stagehand.sources")


def reference_sql(name: str) -> str | None:
    """The reference SQL text for job ``name``, or None when it has none."""
    composed = _composed()
    if name in composed:
        return composed[name]
    for pkg in _PACKAGES:
        f = resources.files(pkg) / f"{name}.sql"
        if f.is_file():
            return f.read_text()
    return None


def all_reference_sql() -> dict[str, str]:
    """Every job name with reference SQL, mapped to its text."""
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text()
    out.update(_composed())
    return out


def _composed() -> dict[str, str]:
    """Statements built from other jobs' SQL, kept as constants beside their jobs."""
    from stagehand.operators.audit_all_sql import AUDIT_REFERENCE_SQL
    from stagehand.plans.proposal_sql import PROPOSAL_REFERENCE_SQL
    from stagehand.streaming.reference_sql import STREAM_REFERENCE_SQL
    return {**AUDIT_REFERENCE_SQL, **PROPOSAL_REFERENCE_SQL, **STREAM_REFERENCE_SQL}
