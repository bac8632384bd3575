"""Independent DuckDB statements of what some queries return, used as test oracles.

Each ``sql/<name>.sql`` file is one SELECT over the raw tables registered
under their own names. Marker lines pull in shared statements: ``-- @typed_feeds``
the six loads' typed tables and the turnover mart, ``-- @balance_walk`` the
day-by-day balance walk, ``-- @loan_mart`` the loan-holiday mart at each
date of a ``snapshot_dates`` table.
"""

from __future__ import annotations

from importlib import resources

# Shared statements a file may pull in, by marker line.
INCLUDES = {"-- @typed_feeds": "typed_feeds", "-- @balance_walk": "balance_walk",
            "-- @loan_mart": "loan_mart"}


def _read(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")


def names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    shared = {f"{v}.sql" for v in INCLUDES.values()}
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and p.name not in shared)


def expand(text: str) -> str:
    """Replace each shared-statement marker line of ``text`` by the statement."""
    for marker, shared in INCLUDES.items():
        if marker in text:
            text = text.replace(marker, _read(shared))
    return text


def expected_sql(name: str) -> str:
    return expand(_read(name))
