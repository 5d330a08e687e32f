"""Cut lineage by materializing a small intermediate result in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadlens.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint and return a DataFrame reading it.

    Used for small per-station dimensions that are measured (for the broadcast decision) and
    then joined: the expensive parse is done once, and a lost executor recomputes nothing
    upstream because the checkpoint lives in the shared folder.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
