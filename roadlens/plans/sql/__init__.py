"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file is the final part of a statement that computes the result of the
query of that name from the landed tables, registered as views under their own names. The
shared common table expressions (locations, stations, nearest location, weather snapshot,
metrics, enriched rows, report) live in ``_common.sql``; a query file either starts with a
``SELECT`` over them or with ``,`` to add CTEs of its own. Readings come from their flat archive
unless the first line names another file of common table expressions. Tests run the SQL in DuckDB and
compare the rows with the Spark job; the SQL shares no code with the jobs.
"""

from __future__ import annotations

from importlib import resources


def _compose(readings: str, common: str, body: str) -> str:
    return f"WITH {readings.strip()}\n{common.strip()}\n{body.strip()}\n"


def reference_sql() -> dict[str, str]:
    """Query name to complete DuckDB SQL, for every query that has a reference statement."""
    files = {e.name: e.read_text(encoding="utf-8") for e in resources.files(__name__).iterdir() if e.name.endswith(".sql")}
    out = {}
    for name, body in files.items():
        if not name.startswith("_"):
            first, _, rest = body.partition("\n")
            source = first.removeprefix("-- readings from ")
            body = body if source == first else rest
            readings = files["_archive.sql" if source == first else source]
            out[name.removesuffix(".sql")] = _compose(readings, files["_common.sql"], body)
    return dict(sorted(out.items()))
