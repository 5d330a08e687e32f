"""Bounded training samples of labelled texts, chosen by hash before any text moves."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from roadlens.operators.joins import broadcast_if_small


def sample_texts(
    texts: DataFrame, key: str, text: str, label: str, sample: int, labels: DataFrame | None = None
) -> list[Row]:
    """(text, label) of up to ``sample`` texts of every label, those whose ``key`` has the smallest hash.

    Labels stand in ``texts`` or, by ``key``, in ``labels``; rows without text or label are left
    out. A hash threshold for each label picks little more than the sample, so that what is sorted
    and sent to the driver depends on ``sample`` and the number of labels, not on the rows.
    """
    source = texts if labels is None else labels
    source = source.filter(F.col(label).isNotNull())
    counts = broadcast_if_small(source.groupBy(label).agg(F.count("*").alias("_count")))
    place = F.xxhash64(key)
    # Places are spread evenly over all signed 64-bit integers.
    share = (place.cast("double") + 2.0**63) / 2.0**64
    factor = 2
    while True:
        picked = source.join(counts, label).filter(share * F.col("_count") <= factor * sample)
        if labels is not None:
            picked = texts.select(key, text).join(broadcast_if_small(picked.select(key, label, "_count")), key)
        first = Window.partitionBy(label).orderBy(place, key)
        ranked = picked.filter(F.col(text).isNotNull()).withColumn("_rank", F.row_number().over(first))
        rows = ranked.filter(F.col("_rank") <= sample).select(text, label).collect()
        found = Counter(row[1] for row in rows)
        # Many picked rows may have no text; then look at more of them.
        short = [row for row in counts.collect() if found[row[0]] < min(sample, row[1]) and row[1] > factor * sample]
        if not short:
            return rows
        factor *= 8
