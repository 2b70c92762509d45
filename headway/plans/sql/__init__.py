"""Reference SQL for the jobs, written for DuckDB over the same stored tables.

Each file states what one job returns, in plain SQL over views named after
the tables (``bronze_arrivals``, ``feed_messages``, ...). A file may use
another job's result as a subquery by writing its name in braces, for
example ``FROM ({silver_arrivals_batch}) s``. The test suite runs the
expanded text next to the Spark jobs and compares the results.
"""

from __future__ import annotations

import re
from importlib import resources

_REF = re.compile(r"\{([a-z_0-9]+)\}")


def _raw(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load(name: str, _seen: tuple[str, ...] = ()) -> str:
    """Text of ``<name>.sql`` with every ``{other}`` reference expanded."""
    if name in _seen:
        raise ValueError(f"circular reference in {name}.sql")
    text = _raw(name)
    return _REF.sub(lambda m: "\n" + load(m.group(1), _seen + (name,)) + "\n", text)


def available() -> list[str]:
    """Names of the jobs with reference SQL (fragments start with an underscore)."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
