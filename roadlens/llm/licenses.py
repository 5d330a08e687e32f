"""Find licences and licence notices in texts and report how much of each is there, and where.

Templates are cut into word triples; winnowing keeps the least hash of every few as the template's
fingerprints, which form an inverted index. A text is scanned for these hashes at once. Where a
template has enough hits, its longest common subsequence with the words around them gives the matched
coverage and the span, however many words were put in between. Where several templates match one
span, the one with the most matched words wins.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.shingles import BASE_INVERSE, U64, chunks, mix, word_hashes

#: Opening notices of common licences, as their stewards publish them.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction"
    ),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-text": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation"
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met"
    ),
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "LGPL-text": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation"
    ),
    "LGPL-text#library": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Library General Public License as published by the Free Software Foundation"
    ),
    "AGPL-text": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation"
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
#: How short notices name a licence.
TITLES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "Apache-2.0": ["Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0 Universal License"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "BSL-1.0": ["Boost Software License, version 1.0"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    **{f"GPL-{v}.0": [f"GNU General Public License, version {v}"] for v in (1, 2, 3)},
    **{f"LGPL-{v}": [f"GNU Lesser General Public License, version {v.removesuffix('.0')}"] for v in ("2.1", "3.0")},
    **{
        f"CC-{kind}-{v}": [f"CC {kind} {v}", f"a Creative Commons {long} {v} International License"]
        for v in ("3.0", "4.0")
        for kind, long in {
            "BY": "Attribution",
            "BY-SA": "Attribution-ShareAlike",
            "BY-ND": "Attribution-NoDerivatives",
            "BY-NC": "Attribution-NonCommercial",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
        }.items()
    },
}


def known_licenses() -> dict[str, str]:
    """Notices and whole texts of licences; what follows ``#`` tells those of one licence apart."""
    short = {f"{name}#{i}": f"Licensed under the {t}" for name, titles in TITLES.items() for i, t in enumerate(titles)}
    short = {name: text.replace("the CC", "CC").replace("the a ", "a ") for name, text in short.items()}
    whole = {f"{file.stem}#text": file.read_text("utf-8") for file in Path(__file__).with_name("license_texts").glob("*.txt")}
    return NOTICES | short | whole


#: Words that tell licences apart, besides version numbers. A notice must have the same ones.
NAMES = frozenset(
    b"mit isc zlib apache bsd gnu lesser affero mozilla mpl eclipse boost cc cc0 creative zero nc sa nd "
    b"noncommercial sharealike noderivatives".split()
)
#: Up to so many words a template is a notice; longer texts are told apart by as many of their first words.
NOTICE_WORDS, TITLE_WORDS = 40, 12
TRIPLE = 3
WINNOW = 2
#: A span grows by further words as long as a third of them match.
GAP_COST = 1 / 3
#: A template is aligned where it has more than one hit for every so many of its words.
SPARSE = 40
#: Every ASCII character that is neither a letter nor a digit separates words.
SEPARATORS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def triples(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word triples of a chunk and the word count before each row's end."""
    hashes, bounds = word_hashes(data, offsets, SEPARATORS)
    joined = np.zeros(max(0, len(hashes) - TRIPLE + 1), np.uint64)
    for i in range(TRIPLE):
        joined += hashes[i : i + len(joined)] * U64(BASE_INVERSE * (2 * i + 1) % 2**64)
    return mix(joined, 11), bounds


def fingerprint_index(templates: Mapping[str, str]) -> dict[int, list[str]]:
    """Templates that have each winnowed fingerprint."""
    index = defaultdict(set)
    for name, text in templates.items():
        data = np.frombuffer(text.encode(), np.uint8)
        hashes, _ = triples(data, np.array([0, len(data)]))
        for at in range(max(1, len(hashes) - WINNOW + 1)):
            index[int(hashes[at + int(np.argmin(hashes[at : at + WINNOW]))])].add(name)
    return {key: sorted(names) for key, names in index.items()}


def best_prefix(template: list[bytes], words: list[bytes]) -> tuple[int, int]:
    """(matched words, length) of the prefix of ``words`` that matches best for its length.

    The longest common subsequence with the template is kept in the bits of one number, a zero for
    every matched word (Hyyro), so each word costs a few operations on it.
    """
    places: dict[bytes, int] = defaultdict(int)
    for i, word in enumerate(template):
        places[word] |= 1 << i
    full = (1 << len(template)) - 1
    open_bits, matched, best = full, 0, (0.0, 0, 0)
    for length, word in enumerate(words, 1):
        hit = open_bits & places.get(word, 0)
        if hit:
            open_bits = ((open_bits + hit) | (open_bits - hit)) & full
            matched = len(template) - open_bits.bit_count()
            best = max(best, (matched - GAP_COST * length, matched, length), key=lambda x: x[0])
    return best[1:]


def align(template: list[bytes], words: list[bytes]) -> tuple[int, int, int]:
    """(matched words, first, end) of the part of ``words`` that is most like the template."""
    _, end = best_prefix(template, words)
    matched, length = best_prefix(template[::-1], words[:end][::-1])
    return matched, end - length, end


def occurrences(
    template: list[bytes], words: list[bytes], places: list[int], coverage: float
) -> Iterator[tuple[int, int, int]]:
    """(matched words, first, end) wherever the template stands near its hits at ``places``."""
    size, done, i = len(template), 0, 0
    while i < len(places):
        place = places[i]
        if bisect_left(places, place + 3 * size) - i <= size // SPARSE:
            i += 1
            continue
        low = max(done, place - size)
        matched, first, end = align(template, words[low : place + 3 * size])
        if matched and matched >= coverage * size:
            done = low + end
            yield matched, low + first, done
            i = max(i + 1, bisect_left(places, done))
        else:
            # Whatever begins within the template's length was in reach of this alignment.
            i = max(i + 1, bisect_left(places, place + size))


def same_name(template: list[bytes], span: list[bytes]) -> bool:
    """Whether a span names the licence of the template, and no other."""

    def names(words: list[bytes]) -> set[bytes]:
        return {word for word in words if word in NAMES or (len(word) == 1 and word.isdigit())}

    if len(template) <= NOTICE_WORDS:
        return names(template) == names(span)
    return names(span[:TITLE_WORDS]) <= names(template)


def best_matches(found: list[tuple[int, float, int, int, str]]) -> list[tuple[int, float, int, int, str]]:
    """Of (matched words, coverage, first, end, name) that share a span, the best one, in text order."""
    kept: list[tuple[int, float, int, int, str]] = []
    for match in sorted(found, key=lambda m: (-m[0], -m[1], m[4])):
        _, _, first, end, _ = match
        if all(2 * (min(end, k[3]) - max(first, k[2])) <= end - first for k in kept):
            kept.append(match)
    return sorted(kept, key=lambda m: m[2])


def notices_in(
    text: bytes, hits: Mapping[str, list[int]], words_of: Mapping[str, list[bytes]], coverage: float
) -> Iterator[tuple[str, float, int, int]]:
    """(notice, coverage, first byte, end byte) for the words at which each notice has hits."""
    likely = {name: places for name, places in hits.items() if len(places) > len(words_of[name]) // SPARSE}
    if not likely:
        return
    spans = [m.span() for m in WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    found = [
        (matched, matched / len(words_of[name]), first, end, name)
        for name, places in likely.items()
        for matched, first, end in occurrences(words_of[name], words, places, coverage)
        if same_name(words_of[name], words[first:end])
    ]
    for _, share, first, end, name in best_matches(found):
        yield name.partition("#")[0], share, spans[first][0], spans[end - 1][1]


def _scan(batches: Iterator[pa.RecordBatch], templates: dict[str, str], coverage: float) -> Iterator[pa.RecordBatch]:
    index = fingerprint_index(templates)
    known = np.array(sorted(index), np.uint64)
    words_of = {name: [w.lower() for w in WORD.findall(text.encode())] for name, text in templates.items()}
    for batch in batches:
        rows = []
        for first, data, offsets in chunks(batch.column("text")):
            hashes, bounds = triples(data, offsets)
            at = np.flatnonzero(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes)
            hits: dict[int, dict[str, list[int]]] = defaultdict(lambda: defaultdict(list))
            for place, row in zip(at.tolist(), (np.searchsorted(bounds, at, "right") - 1).tolist()):
                for name in index[int(hashes[place])]:
                    hits[row][name].append(place - int(bounds[row]))
            for row, places in hits.items():
                text = data[offsets[row] : offsets[row + 1]].tobytes()
                rows.extend((first + row, *notice) for notice in notices_in(text, places, words_of, coverage))
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.record_batch(
            {
                "id": batch.column("id").take(pa.array(columns[0], pa.int64())),
                "notice": pa.array(columns[1], pa.string()),
                "coverage": pa.array(columns[2], pa.float64()),
                "start_byte": pa.array(columns[3], pa.int64()),
                "end_byte": pa.array(columns[4], pa.int64()),
            }
        )


def scan_licenses(
    df: DataFrame, key: str, text: str, templates: Mapping[str, str] | None = None, coverage: float = 0.8
) -> DataFrame:
    """One row per notice found: ``key``, ``notice``, ``coverage``, ``start_byte``, ``end_byte``.

    A notice counts when at least ``coverage`` of its words appear in order; case and punctuation
    do not matter. Without ``templates`` all ``known_licenses`` are looked for. Repeated notices are reported each time. NULL and empty texts have none.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    scan = partial(_scan, templates=dict(templates or known_licenses()), coverage=coverage)
    return rows.mapInArrow(
        scan, "id long, notice string, coverage double, start_byte long, end_byte long"
    ).withColumnRenamed("id", key)
