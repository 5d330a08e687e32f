"""Word shingles of many texts at once, hashed to 64 bits with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text hashed at once; every byte takes up to a hundred bytes of memory meanwhile.
CHUNK_BYTES = 1 << 18
U64 = np.uint64
_RANDOM = np.random.default_rng(20240229)
BYTE_HASH = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}

#: Spaces and the control characters from tab to carriage return end a word.
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd base modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x + U64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an array of texts into (first row, UTF-8 bytes, row offsets); NULL counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def _word_sums(data: np.ndarray, offsets: np.ndarray, is_space: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum of each word's bytes times rising powers of ``BASE``, and where the words start and end."""
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    edge[1:-1] = is_space[data[:-1]]
    edge[offsets] = True
    inside = ~is_space[data]
    starts = np.flatnonzero(inside & edge[:-1])
    follows = np.empty(len(data), bool)
    follows[:-1] = ~inside[1:]
    follows[-1:] = True
    follows[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(inside & follows) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_HASH[LOWER[data]] * powers(BASE, len(data)), out=sums[1:])
    return (sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data))[starts], starts, ends


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, is_space: np.ndarray = IS_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (A-Z in lower case) and the number of words before each row's end.

    A single text longer than ``CHUNK_BYTES`` is read in slices; a word that a slice edge cuts is
    carried on into the next slice.
    """
    if len(offsets) != 2 or len(data) <= CHUNK_BYTES:
        sums, starts, _ = _word_sums(data, offsets, is_space)
        return mix(sums), np.searchsorted(starts, offsets)
    found, carried, length = [], np.empty(0, np.uint64), 0
    for at in range(0, len(data), CHUNK_BYTES):
        part = data[at : at + CHUNK_BYTES]
        sums, starts, ends = _word_sums(part, np.array([0, len(part)]), is_space)
        goes_on = len(carried) and len(starts) and starts[0] == 0
        if goes_on:
            sums[:1] = carried + sums[:1] * U64(pow(BASE, length, 2**64))
        elif len(carried):
            found.append(mix(carried))
        carried = sums[len(sums) - 1 :] if len(ends) and ends[-1] == len(part) else sums[:0]
        if len(carried):
            length = int(ends[-1] - starts[-1]) + (length if goes_on and len(sums) == 1 else 0)
        found.append(mix(sums[: len(sums) - len(carried)]))
    hashes = np.concatenate([*found, mix(carried)])
    return hashes, np.array([0, len(hashes)])


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its word sequences of length ``words``.

    A text with fewer words has its whole sequence as the one shingle; a text without words has
    an empty set.
    """
    for _, data, offsets in chunks(texts):
        hashes, bounds = word_hashes(data, offsets)
        joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for i in range(words):
            joined += hashes[i : i + len(joined)] * U64(BASE_INVERSE * (2 * i + 1) % 2**64)
        joined = mix(joined, words)
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start >= words:
                yield np.unique(joined[start : end - words + 1])
            elif end > start:
                part = hashes[start:end] * (U64(BASE_INVERSE) * (2 * np.arange(end - start, dtype=np.uint64) + U64(1)))
                yield mix(part.sum(keepdims=True), int(end - start))
            else:
                yield np.empty(0, np.uint64)
