"""Every job by name, for the command line and for tests.

Each job takes ``(spark, root)`` where ``root`` is the folder holding the landed tables, and
returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadlens.plans import bronze, dashboards, gold, insights, quality, rebuild, silver
from roadlens.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]


def _collect(*modules) -> dict[str, Job]:
    jobs: dict[str, Job] = {}
    for module in modules:
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_"):
                fn = getattr(module, attr)
                if getattr(fn, "__module__", None) == module.__name__:
                    jobs[attr[: -len("_job")]] = fn
    return dict(sorted(jobs.items()))


JOBS: dict[str, Job] = _collect(gold, silver, bronze, quality, dashboards, insights, rebuild, streaming)
