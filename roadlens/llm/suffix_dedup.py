"""Remove passages that occur more than once in a corpus, with suffix arrays.

Every string of ``passage`` bytes is compared with every other one in three steps:

1. *Regions.* The gram with the least hash inside a passage is its anchor. Neighbouring passages
   with the same anchor hash form a region, so a text is a short list of regions. A region that
   occurs twice is repeated as a whole, and equal passages always share their anchor's hash.
2. *Suffix arrays.* Different regions with equal anchors may still share passages, and so may a
   periodic region with itself, in which the anchor comes again and again. One copy of
   each goes to a shard with all others of its anchor, where a suffix array is refined by prefix
   doubling (Larsson and Sadakane) and common prefixes are found along the text (Kasai). An anchor
   with very many different regions, such as a common footer, is spread over several shards. Their
   sorted passage hashes are matched by binary search, one range of hashes at a time, so that no
   task holds a whole anchor and the work grows with the text, not with its square.
3. *Removal.* Repeated passages go back to the texts that hold them and their bytes are cut out.

Apart from short hashes, whole texts are shuffled once, by their key: looking up contested regions
and cutting the texts are parts of one plan, in which Spark uses the same exchange again. Copies of
a region count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadlens.llm.shingles import BASE, BASE_INVERSE, BYTE_HASH, CHUNK_BYTES, U64, chunks, mix, powers
from roadlens.operators.materialize import materialize

#: A suffix array takes up to a hundred times its text in memory.
SHARD_BYTES = 500_000
#: An anchor's regions stay together up to a quarter of a shard.
PARTS_PER_SHARD = 4
BROADCAST_SPANS = 100_000
#: Texts that are cut at once, as each is held several times meanwhile.
CUT_ROWS = 256
#: Stands for a NULL key, so that its row takes part in joins.
NO_KEY = -(2**63)
POSITION = U64(0xFFFFFFFF)
#: Steps of eight bytes in which all common prefixes are compared at once.
COMPARED_TOGETHER = 64


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def regions(data: np.ndarray, offsets: np.ndarray, passage: int, gram: int) -> tuple[np.ndarray, ...]:
    """(row, anchor hash, region hash, first start, last start, is periodic) of all regions of a chunk.

    Starts are relative to the row. Of equal hashes the leftmost gram is the anchor, so the choice
    depends on the passage alone.
    """
    if len(data) < passage:
        none, hashes = np.empty(0, np.int64), np.empty(0, np.uint64)
        return none, hashes, hashes, none, none, np.empty(0, bool)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_HASH[data] * powers(BASE, len(data)), out=sums[1:])
    back = powers(BASE_INVERSE, len(data) + 1)
    grams = mix((sums[gram:] - sums[:-gram]) * back[: len(data) - gram + 1], 9)
    ranked = (grams & ~POSITION) | np.arange(len(grams), dtype=np.uint64)
    anchor = (sliding_min(ranked, passage - gram + 1) & POSITION).astype(np.int64)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    starts = np.flatnonzero(np.arange(len(anchor)) + passage <= offsets[rows + 1])
    if not len(starts):
        return regions(data[:0], offsets, passage, gram)
    change = (np.diff(grams[anchor[starts]]) != 0) | (np.diff(rows[starts]) != 0)
    first = np.concatenate([[0], np.flatnonzero(change) + 1])
    low, high = starts[first], starts[np.append(first[1:], len(starts)) - 1]
    row, end = rows[low], high + passage
    whole = mix((sums[end] - sums[low]) * back[low] + mix((end - low).astype(np.uint64), 4), 3)
    return row, grams[anchor[low]], whole, low - offsets[row], high - offsets[row], anchor[low] != anchor[high]


def slices(data: np.ndarray, offsets: np.ndarray, passage: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A chunk as it is, or the overlapping slices of a single long text, each with its start.

    Every passage lies whole in the one slice in which it starts.
    """
    if len(offsets) != 2 or len(data) <= CHUNK_BYTES:
        yield 0, data, offsets
        return
    for at in range(0, len(data) - passage + 1, CHUNK_BYTES):
        part = data[at : at + CHUNK_BYTES + passage - 1]
        yield at, part, np.array([0, len(part)])


def _regions(batches: Iterator[pa.RecordBatch], passage: int, gram: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = ((first, *part) for first, *chunk in chunks(batch.column("text")) for part in slices(*chunk, passage))
        for first, start, data, offsets in parts:
            row, anchor, whole, low, high, periodic = regions(data, offsets, passage, gram)
            yield pa.record_batch(
                {
                    "id": batch.column("id").take(pa.array(row + first)),
                    "anchor": pa.array(anchor.view(np.int64)),
                    "region": pa.array(whole.view(np.int64)),
                    "low": pa.array(low + start),
                    "high": pa.array(high + start),
                    "periodic": pa.array(periodic),
                }
            )


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by at least their first ``depth`` bytes; equal ones in text order.

    Suffixes start out sorted by eight bytes. Each round sorts only the groups that are still
    equal, by the rank of what follows, and so doubles the sorted length.
    """
    size = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    key = np.zeros(size, np.uint64)
    for i in range(8):
        key = (key << U64(8)) | padded[i : i + size]
    order = np.argsort(key, kind="stable")
    fresh = np.diff(key[order], prepend=~key[order[:1]]) != 0
    group = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
    rank = np.empty(size + 1, np.int64)
    rank[order], rank[size] = group, -1
    length = 8
    while length < depth:
        alone = fresh & np.append(fresh[1:], True)
        open_places = np.flatnonzero(~alone)
        if not len(open_places):
            break
        suffixes = order[open_places]
        key = rank[suffixes] * (size + 1) + rank[np.minimum(suffixes + length, size)] + 1
        resorted = np.argsort(key, kind="stable")
        order[open_places], key = suffixes[resorted], key[resorted]
        fresh[open_places] = np.diff(key, prepend=-1) != 0
        group = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
        rank[order] = group
        length *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, enough: int) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the one before it (exact up to ``enough``).

    As in Kasai's algorithm the text is followed from left to right: when a suffix and its
    predecessor both move one byte on, their common prefix only gets one byte shorter. Only where
    the predecessor changes are bytes compared, eight at a time for all such places at once.
    """
    before = np.full(len(text) + 1, -2, np.int64)
    before[order[1:]] = order[:-1]
    places = np.sort(order[1:])
    jump = np.ones(len(places), bool)
    jump[1:] = (np.diff(places) != 1) | (before[places[1:]] != before[places[1:] - 1] + 1)
    heads = np.flatnonzero(jump)
    run = np.diff(np.append(heads, len(places)))
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    shared, active = np.zeros(len(heads), np.int64), np.arange(len(heads))
    here, there = places[heads], before[places[heads]]
    for _ in range(COMPARED_TOGETHER):
        a, b = here[active] + shared[active], there[active] + shared[active]
        inside = np.maximum(a, b) < len(text)
        active, a, b = active[inside], a[inside], b[inside]
        differ = words[a] != words[b]
        same = np.where(differ.any(axis=1), differ.argmax(axis=1), 8)
        shared[active] += same
        active = active[(same == 8) & (shared[active] < enough + run[active])]
    for head in active:
        # A long common prefix, as in periodic text, is compared in one go.
        a, b = here[head] + shared[head], there[head] + shared[head]
        size = min(enough + run[head] - shared[head], len(text) - max(a, b))
        differ = text[a : a + size] != text[b : b + size]
        shared[head] += differ.argmax() if differ.any() else size
    along = np.repeat(shared, run) - (np.arange(len(places)) - np.repeat(heads, run))
    prefixes = np.zeros(len(text), np.int64)
    prefixes[places] = np.maximum(along, 0)
    return prefixes[order]


def passage_hashes(texts: list[bytes], passage: int) -> tuple[np.ndarray, np.ndarray]:
    """Where passages start in the joined texts, and their hashes."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = [len(t) for t in texts]
    starts = np.flatnonzero(np.arange(len(data)) + passage <= np.repeat(np.cumsum(sizes), sizes))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_HASH[data] * powers(BASE, len(data)), out=sums[1:])
    return starts, mix((sums[starts + passage] - sums[starts]) * powers(BASE_INVERSE, len(data))[starts], 5)


def is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is among the sorted ``known`` ones, by binary search."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def repeated_starts(texts: list[bytes], passage: int, elsewhere: np.ndarray | None = None) -> list[np.ndarray]:
    """For each text, the starts of passages that also start elsewhere in the texts.

    Passages whose hashes are in the sorted array ``elsewhere`` count as repeated too.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    firsts = ends - [len(t) for t in texts]
    whole = np.arange(len(data)) + passage <= np.repeat(ends, [len(t) for t in texts])
    order = suffix_array(data, passage)
    order = order[whole[order]]
    equal = common_prefixes(data, order, passage) >= passage
    repeated = np.zeros(len(data), bool)
    repeated[order] = equal | np.append(equal[1:], False)
    if elsewhere is not None and len(elsewhere):
        starts, hashes = passage_hashes(texts, passage)
        repeated[starts[is_in(hashes, elsewhere)]] = True
    return [np.flatnonzero(repeated[first:end]) for first, end in zip(firsts, ends)]


def _shard_passages(table: pa.Table, passage: int, ranges: int) -> pa.Table:
    """The sorted distinct passage hashes of a shard, cut into ranges that all shards share."""
    hashes = np.unique(passage_hashes(table.column("body").to_pylist(), passage)[1])
    bounds = np.array([i * 2**64 // ranges for i in range(1, ranges)], np.uint64)
    parts = {i: part for i, part in enumerate(np.split(hashes, np.searchsorted(hashes, bounds))) if len(part)}
    return pa.table(
        {
            "range": pa.array(parts.keys(), pa.int64()),
            "shard": pa.array([table.column("shard")[0].as_py()] * len(parts), pa.int64()),
            "hashes": pa.array([part.tobytes() for part in parts.values()], pa.binary()),
        }
    )


def _shared_passages(table: pa.Table) -> pa.Table:
    """For each shard, those of its hashes in one range that another shard has as well."""
    lists = [np.frombuffer(hashes, np.uint64) for hashes in table.column("hashes").to_pylist()]
    every = np.sort(np.concatenate(lists))
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    found = [own[is_in(own, shared)].tobytes() for own in lists]
    return pa.table({"shard": table.column("shard"), "hashes": pa.array(found, pa.binary())})


def _shard_repeats(table: pa.Table, shared: pa.Table, passage: int) -> pa.Table:
    elsewhere = np.sort(np.frombuffer(b"".join(shared.column("hashes").to_pylist()), np.uint64))
    found = repeated_starts(table.column("body").to_pylist(), passage, elsewhere) if table.num_rows else []
    rows, lows, highs = [], [], []
    for row, starts in enumerate(found):
        if len(starts):
            cut = np.flatnonzero(np.diff(starts) != 1)
            lows.extend(starts[np.append(0, cut + 1)].tolist())
            highs.extend(starts[np.append(cut, len(starts) - 1)].tolist())
            rows.extend([row] * (len(cut) + 1))
    kept = table.select(["anchor", "region"]).take(pa.array(rows, pa.int64()))
    return kept.append_column("from", pa.array(lows, pa.int64())).append_column("to", pa.array(highs, pa.int64()))


def cut_spans(text: bytes, spans: list[tuple[int, int]], passage: int) -> tuple[bytes, int, int]:
    """(what is left, bytes removed, runs removed) without the union of [from, to + passage)."""
    parts, at, removed, runs = [], 0, 0, 0
    for low, high in sorted(spans):
        if low > at or not runs:
            parts.append(text[at:low])
            runs += 1
            at = low
        end = max(at, high + passage)
        removed, at = removed + end - at, end
    return b"".join([*parts, text[at:]]), removed, runs


def _cut(batches: Iterator[pa.RecordBatch], passage: int, as_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(at, CUT_ROWS) for whole in batches for at in range(0, whole.num_rows, CUT_ROWS)):
        texts, cuts = batch.column("text").cast(pa.binary()).to_pylist(), []
        for body, spans in zip(texts, batch.column("spans").to_pylist()):
            cuts.append(cut_spans(body or b"", [(s["from"], s["to"]) for s in spans or ()], passage))
        kept = [left.decode("utf-8", "ignore") if as_text else left for left, _, _ in cuts]
        yield pa.record_batch(
            {
                "rest": batch.column("rest"),
                "kept": pa.array(kept, pa.string() if as_text else pa.binary()),
                "n_removed": pa.array([removed for _, removed, _ in cuts], pa.int64()),
                "n_spans": pa.array([runs for _, _, runs in cuts], pa.int64()),
            }
        )


def remove_repeated_passages(
    df: DataFrame, key: str, text: str, passage: int = 400, as_text: bool = False
) -> DataFrame:
    """Every row of ``df`` with ``kept``, ``n_removed`` and ``n_spans`` in place of ``text``.

    Every byte covered by a string of ``passage`` bytes that also starts anywhere else, in the
    same or another text, is removed; ``n_spans`` counts the maximal removed runs. Texts are UTF-8
    bytes, NULL counts as empty, and no passage spans two texts. ``kept`` is binary, as a cut may
    fall inside a character; with ``as_text`` it is a string without such partial characters.
    ``key`` must be a unique integer; one NULL is allowed. Columns named like the new ones are
    replaced.
    """
    row_id = F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("id")
    rows = df.select(row_id, F.col(text).alias("text"))
    schema = "id long, anchor long, region long, low long, high long, periodic boolean"
    found = materialize(rows.mapInArrow(partial(_regions, passage=passage, gram=passage // 5), schema))
    distinct = found.groupBy("anchor", "region").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "low", "high")).alias("at"), F.max("periodic").alias("periodic")
    )
    distinct = materialize(distinct)
    length = F.col("high") - F.col("low") + passage
    variants = distinct.groupBy("anchor").agg(
        F.count("*").alias("count"), F.sum(F.col("at.high") - F.col("at.low") + passage).alias("bytes"), F.max("periodic").alias("periodic")
    )
    parts = F.ceil(F.col("bytes") * PARTS_PER_SHARD / SHARD_BYTES).alias("parts")
    contested = distinct.join(variants.filter("count > 1 OR periodic").select("anchor", parts), "anchor")
    contested = materialize(contested.select("anchor", "region", "parts", "at.*"))
    size = contested.agg(F.count("*"), F.sum(length), F.sum(F.when(F.col("parts") > 1, length))).first()
    small = size[0] < BROADCAST_SPANS
    shards = max(1, (size[1] or 0) // SHARD_BYTES)
    part = F.pmod(F.xxhash64("region"), F.col("parts"))
    contested = contested.withColumn("shard", F.pmod(F.xxhash64("anchor", part), F.lit(shards)))

    def bodies(of: DataFrame) -> DataFrame:
        body = F.substring(F.col("text").cast("binary"), F.col("low").cast("int") + 1, length.cast("int"))
        joined = rows.join(of.hint("broadcast" if small else "shuffle_hash"), "id")
        return joined.select("shard", "anchor", "region", body.alias("body"))

    if size[2] and shards > 1:
        ranges = -(-size[2] // (4 * SHARD_BYTES))
        shared = (
            bodies(contested.filter("parts > 1"))
            .groupBy("shard")
            .applyInArrow(lambda table: _shard_passages(table, passage, ranges), "range long, shard long, hashes binary")
            .groupBy("range")
            .applyInArrow(lambda table: _shared_passages(table), "shard long, hashes binary")
            .filter(F.octet_length("hashes") > 0)
        )
    else:
        shared = df.sparkSession.createDataFrame([], "shard long, hashes binary")
    repeats = (
        bodies(contested)
        .groupBy("shard")
        .cogroup(shared.groupBy("shard"))
        .applyInArrow(
            lambda table, others: _shard_repeats(table, others, passage), "anchor long, region long, `from` long, `to` long"
        )
    )
    copied = distinct.filter("copies > 1").select(
        "anchor", "region", F.lit(0).cast("long").alias("from"), (F.col("at.high") - F.col("at.low")).alias("to")
    )
    spans = found.join(copied.unionByName(repeats), ["anchor", "region"]).select(
        "id", F.struct((F.col("low") + F.col("from")).alias("from"), (F.col("low") + F.col("to")).alias("to")).alias("span")
    )
    spans = spans.groupBy("id").agg(F.collect_list("span").alias("spans"))
    others = [c for c in df.columns if c not in (text, "kept", "n_removed", "n_spans")]
    rest = df.select(row_id, F.struct(*[F.col(f"`{c}`") for c in others]).alias("rest"))
    # The other columns travel with the spans, so that the exchange of the texts is the same as above.
    joined = rows.join(rest.join(spans, "id", "left").hint("shuffle_hash"), "id").select("rest", "text", "spans")
    schema = StructType().add("rest", rest.schema["rest"].dataType).add("kept", "string" if as_text else "binary")
    schema = schema.add("n_removed", "long").add("n_spans", "long")
    cut = joined.mapInArrow(partial(_cut, passage=passage, as_text=as_text), schema)
    return cut.select(*[F.col(f"rest.`{c}`") for c in others], "kept", "n_removed", "n_spans")
