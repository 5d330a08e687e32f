"""Corpus operators against brute force and exact round trips, on small made-up rows."""

import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roadlens.llm import (
    fingerprints,
    language,
    licenses,
    mixing,
    neighbours,
    ngram_join,
    packing,
    samples,
    sharding,
    suffix_dedup,
    topk,
    toxicity,
)
from roadlens.llm import shingles as shingles_module
from roadlens.llm.queries import word_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, shard string"


def made_up_texts() -> list[str | None]:
    """Random words with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(5, 160))) for _ in range(40)]
    for original in texts[:12]:
        copy = original.split(" ")
        copy[rng.randrange(len(copy))] = "changed"
        texts += [" ".join(copy), original.upper()]
    passage = " ".join(rng.choices(words, k=90))
    texts += [f"{a} {passage} {b}" for a, b in zip(texts[20:26], texts[26:32])]
    texts += ["ab " * 400, "x" * 900, "one", "one two", "one two", " \n\t", "", None, None, "naïve Été \U0001f600 " * 30]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}", None, "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None, words: int) -> set:
    found = (text or "").lower().split()
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (1, 70)])
def test_similar_texts_match_comparing_all_pairs(docs, texts, words, percent):
    sets = {i: shingles(t, words) for i, t in texts.items()}
    component = {i: i for i in texts}
    for a, b in combinations(texts, 2):
        both = len(sets[a] & sets[b])
        if sets[a] and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    rows = ngram_join.link_similar_texts(docs, "doc_id", "text", words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), component[i]) for i in texts}


def test_large_groups_are_joined_in_blocks(docs, monkeypatch):
    def result():
        return sorted(map(tuple, ngram_join.link_similar_texts(docs, "doc_id", "text").collect()))

    whole = result()
    monkeypatch.setattr(ngram_join, "GROUP_SHINGLES", 100)
    assert result() == whole


@pytest.mark.parametrize(("passage", "broadcast"), [(60, 10**6), (400, 10**6), (60, 0)])
def test_repeated_passages_match_comparing_all_strings(docs, texts, passage, broadcast, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BROADCAST_SPANS", broadcast)
    data = {i: (t or "").encode() for i, t in texts.items()}
    starts = {}
    for i, text in data.items():
        for at in range(len(text) - passage + 1):
            starts.setdefault(text[at : at + passage], []).append((i, at))
    cut = {i: bytearray(len(text)) for i, text in data.items()}
    for places in starts.values():
        for i, at in places if len(places) > 1 else ():
            cut[i][at : at + passage] = b"\1" * passage
    rows = suffix_dedup.remove_repeated_passages(docs, "doc_id", "text", passage).collect()
    assert len(rows) == len(data)
    for row in rows:
        marks = bytes(cut[row.doc_id])
        assert row.kept == bytes(b for b, gone in zip(data[row.doc_id], marks) if not gone)
        assert (row.n_removed, row.n_spans) == (sum(marks), len(marks.replace(b"\0", b" ").split()))


@pytest.mark.parametrize("shard", [10_000, 20_000])
def test_a_common_footer_is_spread_over_bounded_suffix_arrays(spark, monkeypatch, shard):
    rng = random.Random(8)

    def noise(size: int) -> str:
        return "".join(rng.choices("abcdefgh ", k=size))

    # The footer is shorter than a passage; every tenth text also repeats what stands around it.
    footer, before, after = noise(90), noise(40), noise(40)
    data = [
        noise(100) + (before + footer + after if i % 10 == 0 else noise(40) + footer + noise(40)) + noise(100)
        for i in range(400)
    ]
    find = suffix_dedup._shard_repeats

    def bounded(table, *rest):
        assert sum(map(len, table.column("body").to_pylist())) < 2.5 * shard
        return find(table, *rest)

    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", shard)
    monkeypatch.setattr(suffix_dedup, "_shard_repeats", bounded)
    df = spark.createDataFrame(list(enumerate(data)), "doc_id long, text string")
    rows = suffix_dedup.remove_repeated_passages(df, "doc_id", "text", 100).collect()
    starts = {}
    for i, text in enumerate(data):
        for at in range(len(text) - 99):
            starts.setdefault(text[at : at + 100], []).append((i, at))
    cut = {i: set() for i in range(len(data))}
    for places in starts.values():
        for i, at in places if len(places) > 1 else ():
            cut[i].update(range(at, at + 100))
    assert {r.doc_id: r.n_removed for r in rows} == {i: len(gone) for i, gone in cut.items()}
    assert sum(map(bool, cut.values())) >= 40


def test_documents_with_clashing_or_missing_ids_are_told_apart(spark):
    rng = random.Random(6)
    a, b, c, d = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (None, c), (None, c)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, df, "").collect()
    assert sorted(r.text for r in kept) == sorted([a, b, c])
    df = spark.createDataFrame([(None, f"one {d}"), (None, f"two {d}"), (3, a), (3, b)], "doc_id long, text string")
    cut = corpus_pipeline.cut_repeated_passages(spark, df, "").collect()
    assert sorted(r.text for r in cut) == sorted(["one", "two", a, b])


def test_packing_returns_every_token_once(docs, texts):
    tokenizer = Tokenizer.from_file(word_tokenizer())
    rows = packing.pack_documents(docs, "doc_id", "text", word_tokenizer(), end_id=2, size=64).collect()
    for i, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in pieces] == np.cumsum([0, *[p.length for p in pieces[:-1]]]).tolist()
    for sequence in {r.sequence_id for r in rows}:
        pieces = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        used = 0
        for piece in pieces:
            assert piece.offset == used
            used += piece.length
        assert used <= 64 and used & (used - 1) == 0


def test_shards_are_even_and_few_rows_move(docs, spark):
    rows = sharding.shard_rows(docs, "doc_id", 7).collect()
    for shard in range(7):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (len(rows) // 7, len(rows) // 7 + 1)
    many = spark.range(20000)
    before, after = (sharding.shard_rows(many, "id", n, slack=0.2).select("id", "shard") for n in (10, 11))
    moved = before.join(after.withColumnRenamed("shard", "later"), "id").filter("shard <> later").count()
    assert moved < 20000 * 0.3


def pair_signs(text: str) -> np.ndarray:
    """For each bit, how many word pairs have it set in their hash less those that have not."""
    signs = np.zeros(64)
    for line in text.split("\n"):
        words = [word.encode() for word in ["\n", *line.split(" "), "\n"]]
        for a, b in zip(words, words[1:]):
            pair = xxhash.xxh64_intdigest(b, xxhash.xxh64_intdigest(a, 42))
            signs += [1 if pair >> bit & 1 else -1 for bit in range(64)]
    return signs


def cosine(a: np.ndarray, b: np.ndarray) -> float:
    norms = np.sqrt((a @ a) * (b @ b))
    return 1.0 if (a == b).all() else min(1.0, max(0.0, a @ b / norms)) if norms else 0.0


@pytest.mark.parametrize(("shards", "slack"), [(1, 0.0), (7, 0.0), (24, 0.0), (7, 0.3)])
def test_shards_match_walking_the_ring_row_by_row(docs, shards, slack):
    place = F.pmod(F.xxhash64("doc_id"), F.lit(sharding.RING_SLOTS)).alias("place")
    hashed = docs.select("doc_id", place, F.xxhash64(F.lit(1), "doc_id").alias("order")).collect()
    points = sharding.ring_points(shards, 100)
    size = len(hashed)
    room = [-(-size * (1 + slack) // shards) if slack else size // shards + (s < size % shards) for s in range(shards)]
    expected = {}
    for row in sorted(hashed, key=lambda r: (r.place, r.order)):
        clockwise = [s for slot, s in points if slot >= row.place] + [s for _, s in points]
        shard = next(s for s in clockwise if room[s] > 0)
        room[shard] -= 1
        expected[row.doc_id] = shard
    assert {r.doc_id: r.shard for r in sharding.shard_rows(docs, "doc_id", shards, slack=slack).collect()} == expected


def test_likeness_of_versions_and_next_texts_matches_counting_word_pairs(docs, texts, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_BUCKET", 5)
    monkeypatch.setattr(neighbours, "QUANTILES", 4)
    placed = neighbours.with_next_lower(docs, "doc_id").withColumn("version", F.concat("text", F.lit(" and more words")))
    rows = {r.doc_id: r for r in fingerprints.compare_versions(placed, "doc_id", "text", "version", ["source"]).collect()}
    assert {i: r.source for i, r in rows.items()} == {i: f"s{i % 3}" for i in texts}
    order = sorted(texts, reverse=True)
    signs = {i: pair_signs(t or "") for i, t in texts.items()}
    for i, after in zip(order, [*order[1:], order[0]]):
        version = pair_signs("" if texts[i] is None else f"{texts[i]} and more words")
        assert rows[i].near_version == pytest.approx(cosine(signs[i], version))
        assert rows[i].near_next == pytest.approx(cosine(signs[i], signs[after]))
    prints = {(texts[i] or "", r.fingerprint) for i, r in rows.items()}
    assert len(prints) == len({t for t, _ in prints}) == len({f for _, f in prints})


def test_fingerprints_add_up(spark):
    rows = spark.createDataFrame([(0, "b c\na"), (1, "a"), (2, "b c"), (3, "a\nb c")], "id long, text string")
    found = fingerprints.fingerprint(rows, "text", ["id"], []).select("id", F.struct("lines", "pairs", "counts").alias("f"))
    a, b, c, d = (found.filter(F.col("id") == i).select(F.col("f").alias(n)) for i, n in enumerate("abcd"))
    joined = a.crossJoin(b).crossJoin(c).crossJoin(d)
    added, removed = fingerprints.combine(F.col("b"), F.col("c")), fingerprints.combine(F.col("a"), F.col("b"), -1)
    assert joined.select(added == F.col("a"), removed == F.col("c"), F.col("a") == F.col("d")).first() == (True, True, True)


def test_top_rows_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in rng.normal(0, 0.2, 16)] for _ in range(300)]
    vectors += [vectors[0], vectors[1], None, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    rows = topk.top_by_inner_product(df, "vec_id", "embedding", F.col("vec_id") % 50 == 0, k=10).collect()
    scaled = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in enumerate(vectors[:302])}
    expected = set()
    for query in range(0, 302, 50):
        scores = sorted((-int(scaled[query] @ v), i) for i, v in scaled.items() if i != query)[:10]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in rows} == expected


def test_mix_meets_its_weights_and_passes_shortages_to_siblings(spark):
    rows = [(i, "w " * 10, "big" if i < 600 else "mid" if i < 900 else "tiny") for i in range(1000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = {"source": {"big": 1, "mid": 1, "tiny": 2}}
    levels = {"source": F.col("source")}
    mixed = mixing.mix_sources(df, "doc_id", levels, mixing.word_count(F.col("text")), 0.8, weights, max_epochs=2)
    counts = dict(mixed.groupBy("source").count().collect())
    # Tiny may give 200 of its 400; the other two share the rest alike.
    assert counts["tiny"] == 200 and abs(counts["big"] - 300) <= 1 and abs(counts["mid"] - 300) <= 1
    assert mixed.groupBy("doc_id", "epoch").count().filter("count > 1").count() == 0


def pour(tree: dict, path: tuple, budget: float, weights: dict) -> dict:
    """Leaf budgets by giving out what is left, again and again, among the children with room."""
    children = sorted({leaf[: len(path) + 1] for leaf in tree if leaf[: len(path)] == path})
    if children == [path] or not children:
        return {path: budget}
    room = {c: sum(size for leaf, size in tree.items() if leaf[: len(c)] == c) for c in children}
    given, left = dict.fromkeys(children, 0.0), budget
    while left > 1e-9 and any(room[c] - given[c] > 1e-9 for c in children):
        open_children = [c for c in children if room[c] - given[c] > 1e-9]
        total, share = sum(weights[c[-1]] for c in open_children), left
        for child in open_children:
            more = min(share * weights[child[-1]] / total, room[child] - given[child])
            given[child] += more
            left -= more
    return {leaf: b for child in children for leaf, b in pour(tree, child, given[child], weights).items()}


@pytest.mark.parametrize("budget", [0.3, 0.9, 1.7])
def test_budgets_match_pouring_them_down_the_tree(spark, budget):
    sizes = {("a", "x"): 900, ("a", "y"): 50, ("b", "x"): 30, ("b", "y"): 20, ("c", "z"): 400}
    weights = {"a": 1.0, "b": 3.0, "c": 2.0, "x": 1.0, "y": 2.0, "z": 1.0}
    leaves = spark.createDataFrame([(*leaf, size) for leaf, size in sizes.items()], "top string, low string, tokens long")
    shared = mixing.share_budget(leaves, ["top", "low"], {"top": weights, "low": weights}, budget * 1400, 1.0, 2)
    expected = pour({leaf: 2 * size for leaf, size in sizes.items()}, (), budget * 1400, weights)
    assert {(r.top, r.low): r.allotted for r in shared.collect()} == pytest.approx(expected)


def test_licence_notices_are_found_where_they_stand(spark):
    notice = licenses.NOTICES["GPL-3.0"]
    texts = [f"Some words. {notice} More words.", notice.replace("licensed", "published").upper(), "licensed under nothing", None, ""]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id", "text").collect()
    assert {(r.doc_id, r.notice) for r in rows} == {(0, "GPL-3.0"), (1, "GPL-3.0")}
    exact = next(r for r in rows if r.doc_id == 0)
    assert (exact.coverage, texts[0][exact.start_byte : exact.end_byte]) == (1.0, notice.rstrip("."))


def test_licence_notices_with_insertions_and_without_their_start_are_found(spark):
    words = licenses.NOTICES["MIT-text"].split()
    half = len(words) // 2
    texts = [
        " ".join([*words[:half], "and here somebody put seven more words", *words[half:]]),
        " ".join(words[5:]),
        " ".join(words * 3),
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licenses.scan_licenses(df, "doc_id", "text").filter("notice = 'MIT-text'").collect()
    assert sorted(r.doc_id for r in rows) == [0, 1, 2, 2, 2]
    assert [r.coverage for r in rows if r.doc_id != 1] == [1.0] * 4


def test_whole_licences_are_found_and_named_right(spark):
    texts = licenses.known_licenses()
    whole = [name for name in texts if name.endswith("#text")]
    rows = [(f"Some words. {texts[name]} More words.", name.removesuffix("#text")) for name in whole]
    rows += [
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Released under the ISC License.", "ISC"),
        (licenses.NOTICES["LGPL-text"], "LGPL-text"),
    ]
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id long, text string")
    found = licenses.scan_licenses(df, "doc_id", "text").collect()
    assert sorted((r.doc_id, r.notice) for r in found) == [(i, name) for i, (_, name) in enumerate(rows)]
    assert all(r.coverage > 0.95 for r in found if r.doc_id < len(whole))


def test_gradients_match_finite_differences():
    network = toxicity.Network(1)
    network.p = {name: value.astype(np.float64) for name, value in network.p.items()}
    windows, _, words, chars = toxicity.number_words(["good day to you all", "you vile thing"])
    labels = np.array([0.0, 1.0])

    def loss() -> float:
        table, _ = network.inputs(words, chars)
        p = toxicity.sigmoid(network.pool(table[windows.T], windows.T > 0)[0])
        return float(-(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean())

    grads = network.gradients(windows.T, words, chars, labels)
    for name, grad in grads.items():
        at = np.unravel_index(np.argmax(np.abs(grad)), grad.shape)
        kept = network.p[name][at]
        network.p[name][at] = kept + 1e-3
        above = loss()
        network.p[name][at] = kept - 1e-3
        slope = (above - loss()) / 2e-3
        network.p[name][at] = kept
        assert slope == pytest.approx(float(grad[at]), rel=0.05, abs=1e-5)


def test_toxic_text_is_seen_anywhere_in_text_without_spaces():
    # Made-up texts; four invented syllables stand for an insult.
    rng = random.Random(4)

    def text(toxic: bool) -> str:
        signs = rng.choices("的一是不了人我在有他这中大来上国", k=60)
        if toxic:
            signs[rng.randrange(20, 50)] = "坏蛋坏蛋"
        return "".join(signs)

    labels = [i % 2 for i in range(1500)]
    network = toxicity.train([text(label == 1) for label in labels], labels, rounds=2)
    scores = toxicity.Scorer(network).score([text(label == 1) for label in labels[:100]])
    assert all((score > 0.5) == (label == 1) for score, label in zip(scores, labels))


def test_pieces_of_long_words_hold_every_gram():
    for word in ["short", "a-path/with_many-joined/words", "的一是不了人我在有他", "\U0001f600é" * 9]:
        parts = [part.encode() for part in toxicity.pieces(word)]
        data = word.encode()
        assert max(map(len, parts)) <= toxicity.PIECE
        assert all(any(data[i : i + 4] in part for part in parts) for i in range(len(data) - 3))


def test_languages_use_all_evidence(spark):
    # Made-up words stand for two languages.
    model = language.train_text_model(["tha the thi " * 50, "ost ust est " * 50], ["en", "de"])
    pages = [(i, f"http://a.example.de/{i}", "<html lang='de'><p>ost ust est ost</p></html>") for i in range(20)]
    pages += [(i, f"http://b.example.com/{i}", "<html lang='en'><p>tha thi the tha</p></html>") for i in range(20, 40)]
    pages += [(40, "http://a.example.de/x", "<p></p>"), (41, "http://b.example.com/x", None), (42, None, None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.lang for r in language.identify_languages(df, "page_id", "url", "html", *model).collect()}
    assert len(found) == 43
    assert all(found[i] == ("de" if i < 20 or i == 40 else "en") for i in range(42))


def test_empty_tables_give_empty_results(empty):
    results = [
        ngram_join.link_similar_texts(empty, "doc_id", "text"),
        suffix_dedup.remove_repeated_passages(empty, "doc_id", "text"),
        packing.pack_documents(empty, "doc_id", "text", word_tokenizer(), end_id=2),
        sharding.shard_rows(empty, "doc_id", 3),
        fingerprints.compare_versions(neighbours.with_next_lower(empty, "doc_id"), "doc_id", "text", "lang", []),
        mixing.mix_sources(empty, "doc_id", {"lang": F.col("lang")}, mixing.word_count(F.col("text")), 1.0),
        licenses.scan_licenses(empty, "doc_id", "text"),
        empty.select(toxicity.toxicity_score(F.col("text"), toxicity.fit(empty, empty.withColumn("toxic", F.lit(1)), "doc_id", "text", "toxic"))),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_samples_are_the_smallest_hashes_of_each_label(spark):
    rows = [(i, None if i % 3 == 0 else f"text {i}", "rare" if i % 50 == 1 else None if i % 11 == 0 else "common") for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, text string, label string").repartition(4)
    order = [r[0] for r in df.orderBy(F.xxhash64("id"), "id").select("id").collect()]
    for sample in (5, 400, 5000):
        expected = set()
        for label in ("rare", "common"):
            usable = [i for i in order if rows[i][1] and rows[i][2] == label]
            expected |= {(rows[i][1], label) for i in usable[:sample]}
        assert set(map(tuple, samples.sample_texts(df, "id", "text", "label", sample))) == expected
        apart = samples.sample_texts(df.drop("label"), "id", "text", "label", sample, df.select("id", "label"))
        assert set(map(tuple, apart)) == expected


def test_pages_without_a_language_model_and_with_unclosed_tags(spark, empty):
    languages, model = language.fit_text_model(empty, "doc_id", "text", "lang")
    pages = spark.createDataFrame([(1, "http://a.example", "<script>" * 20_000 + "<!--" * 20_000)], "page_id long, url string, html string")
    assert language.identify_languages(pages, "page_id", "url", "html", languages, model).first().lang is None
    model = language.train_text_model(["tha the thi " * 50], ["en"])
    assert language.identify_languages(pages, "page_id", "url", "html", *model).first().lang == "en"
    assert language.identify_languages(pages.limit(0), "page_id", "url", "html", *model).count() == 0


def test_pipeline_keeps_columns_that_share_names_with_its_own(spark):
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(6)]
    rows = [(i, text, "en", "s", len(text), *[f"{c}{i}" for c in "abcdefg"]) for i, text in enumerate([*texts, texts[0]])]
    clashing = ("score", "_row", "row", "rest", "kept", "epoch", "n_spans")
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in clashing))
    network = toxicity.Network()
    kept = df.filter(toxicity.toxicity_score(F.col("text"), network) <= 1)
    assert kept.count() == 7
    for stage, left in ((corpus_pipeline.drop_near_duplicates, 6), (corpus_pipeline.cut_repeated_passages, 5), (corpus_pipeline.mix_to_weights, 7)):
        found = stage(spark, df, "")
        assert found.columns == df.columns
        found = {tuple(r[5:]) for r in found.collect()}
        assert len(found) == left and found <= {r[5:] for r in rows}


def test_long_texts_are_read_in_slices(monkeypatch):
    rng = random.Random(11)
    long = ["".join(rng.choices("abAB  \n", k=5000)), "x" * 3000 + " y " + "z" * 700, " " * 900, "ab " * 900 + "end"]
    whole = [shingles_module.word_hashes(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)]))[0] for t in long]
    monkeypatch.setattr(shingles_module, "CHUNK_BYTES", 64)
    for text, hashes in zip(long, whole):
        sliced, bounds = shingles_module.word_hashes(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
        assert (sliced == hashes).all() and bounds.tolist() == [0, len(hashes)]


def test_long_and_periodic_texts_give_few_regions(spark):
    size = 2_500_000
    rng = random.Random(12)
    varied = "".join(rng.choices("abcdefgh ", k=size))
    data = np.frombuffer(b"q" * 100_000, np.uint8)
    assert len(suffix_dedup.regions(data, np.array([0, len(data)]), 400, 80)[0]) == 1
    passage = "".join(rng.choices("abcdefgh ", k=500))
    # The passage lies across the edge of a slice.
    edge = shingles_module.CHUNK_BYTES - 250
    rows = [(0, varied[:edge] + passage + varied[edge:]), (1, "q" * size), (2, f"start.{passage}.end"), (3, "ab" * 150 + "c")]
    df = spark.createDataFrame(rows, "id long, text string")
    found = {r.id: r for r in suffix_dedup.remove_repeated_passages(df, "id", "text", 400, as_text=True).collect()}
    assert (found[0].n_removed, found[0].n_spans, found[0].kept) == (500, 1, varied)
    assert (found[1].n_removed, found[1].n_spans) == (size, 1)
    assert (found[2].kept, found[3].n_removed) == ("start..end", 0)


def test_passage_removal_holds_few_texts_in_memory_at_once():
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefgh ", k=2000)) for _ in range(4000)]
    rest, spans = pa.array([{"id": i} for i in range(len(texts))]), pa.array([[{"from": 0, "to": 100}]] * len(texts))
    batch = pa.record_batch({"id": pa.array(range(len(texts))), "text": pa.array(texts), "rest": rest, "spans": spans})

    def peak(rows) -> int:
        tracemalloc.start()
        try:
            assert sum(part.num_rows for part in rows) >= len(texts)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(suffix_dedup._regions(iter([batch]), 200, 40)) < 40_000_000
    assert peak(suffix_dedup._cut(iter([batch]), 200, True)) < 4_000_000
