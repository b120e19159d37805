"""The credit pipeline and its jobs, declared on top of the operators.

Beside the job code lie ``<name>.sql`` files: reference SQL that states, in
plain standard SQL over the stored tables, what a job returns.  The test suite
runs them in an independent engine and compares the results cell by cell.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL stored beside the jobs as ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
