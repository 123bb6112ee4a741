"""Plain-SQL statements of what the named queries return, for cross-checking.

Each named query that a single SQL statement can describe has a ``.sql`` file
next to the code that implements it.  The statements are written for DuckDB
over the source tables registered as views under their own names, and state
the result independently of the Spark plan: the test suite runs both and
compares them.  Parameters are filled in from :mod:`salesmart.jobs`.
"""

from __future__ import annotations

from importlib import resources

from salesmart import jobs

_PACKAGES = ("salesmart.operators", "salesmart.plans", "salesmart.streaming")


def parameters() -> dict:
    return {
        "day": jobs.DAY.isoformat(),
        "country": jobs.COUNTRY,
        "as_of": jobs.AS_OF.isoformat(),
        "days": jobs.LOOKBACK_DAYS,
        "now": jobs.NOW.isoformat(sep=" "),
        "seed": jobs.SEED,
        "max_days_plus_1": jobs.MAX_DAYS + 1,
        "min_spend": jobs.MIN_SPEND,
        "n": jobs.NTH,
        "k": jobs.TOP_K,
        "rate": jobs.RATE,
        "max_speed": jobs.MAX_SPEED,
        "factor": jobs.OVERSIZED_FACTOR,
    }


def available() -> list[str]:
    names = []
    for package in _PACKAGES:
        names += [f.name[:-4] for f in resources.files(package).iterdir() if f.name.endswith(".sql")]
    return sorted(names)


def expected_sql(name: str) -> str:
    """The SQL statement for query ``name`` with its parameters filled in."""
    for package in _PACKAGES:
        f = resources.files(package) / f"{name}.sql"
        if f.is_file():
            return f.read_text().format(**parameters())
    raise KeyError(name)
