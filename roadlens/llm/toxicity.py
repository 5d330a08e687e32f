"""Toxicity scores from a small bidirectional recurrent network with attention, in numpy.

A word enters the network as an embedding of the whole word and of its character n-grams, so that
spellings never seen in training still resemble known ones. Long words, and text written without
spaces, are cut into overlapping pieces that count as words, so that every n-gram is read. Gated recurrent units read a window of
words in both directions, attention pools their states, and a logistic unit scores the window. A
text is as toxic as the worst of its overlapping windows.

The network is trained on a bounded sample of labelled texts: labels belong to texts, so in each
round the window that looks worst stands for its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from roadlens.llm.samples import sample_texts

WINDOW, STEP = 32, 24
WORD_BUCKETS, CHAR_BUCKETS = 8192, 16384
EMBEDDING, HIDDEN = 8, 8
CHAR_GRAMS = 12
#: Bytes of a word whose 4-grams, with a mark at either end, are all read.
PIECE = CHAR_GRAMS + 1
CACHED_WORDS = 100_000
LEARNED_WORDS = 4096
SCORED_TEXTS = 128
PUNCTUATION = ".,;:!?\"'()[]{}<>*#%&$-_"


def pieces(word: str) -> list[str]:
    """A word cut between characters into pieces of at most ``PIECE`` bytes.

    Each piece repeats at least the last three bytes of the one before, so no 4-gram is lost.
    """
    data, start, found = word.encode(), 0, []

    def boundary(at: int) -> int:
        while data[at] & 0xC0 == 0x80:
            at -= 1
        return at

    while len(data) - start > PIECE:
        end = boundary(start + PIECE)
        found.append(data[start:end].decode())
        start = boundary(end - 3)
    return [*found, data[start:].decode()]


def split_words(texts: list[str]) -> list[list[str]]:
    """The words of each text, long ones in pieces."""
    split = [text.split() for text in texts]
    distinct = [set(words) for words in split]
    cut = {}
    for word in set().union(*distinct):
        if len(word) > PIECE or not word.isascii():
            parts = pieces(word.lower())
            if len(parts) > 1:
                cut[word] = parts
    long = set(cut)
    return [
        words if long.isdisjoint(own) else [piece for word in words for piece in cut.get(word, (word,))]
        for words, own in zip(split, distinct)
    ]


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of words without case and punctuation, and of their character 4-grams.

    Bucket 0 means none.
    """
    framed = [f"^{word.lower().strip(PUNCTUATION)}$".encode() for word in words]
    whole = np.array([crc32(word) % (WORD_BUCKETS - 1) + 1 if len(word) > 2 else 0 for word in framed], np.int32)
    data = np.frombuffer(b"".join([*framed, b"\0" * (CHAR_GRAMS + 3)]), np.uint8).astype(np.uint32)
    ends = np.cumsum([len(word) for word in framed])
    places = (ends - [len(word) for word in framed])[:, None] + np.arange(CHAR_GRAMS)
    codes = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    buckets = (codes * np.uint32(2654435761) >> np.uint32(8)) % (CHAR_BUCKETS - 1) + 1
    return whole, np.where(places + 4 <= ends[:, None], buckets[places], 0).astype(np.int32)


def window_starts(words: int) -> range:
    """Starts of the overlapping windows that cover a text; an empty text has one empty window."""
    return range(0, max(1, words - (WINDOW - STEP)), STEP)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Parameters by name, with the forward and backward pass over batches of windows."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        self.p = {
            "word": normal(WORD_BUCKETS, EMBEDDING, scale=0.1),
            "char": normal(CHAR_BUCKETS, EMBEDDING, scale=0.1),
            "in": normal(2 * EMBEDDING, 6 * HIDDEN, scale=0.4),
            "bias": np.zeros(6 * HIDDEN, np.float32),
            "forth": normal(HIDDEN, 3 * HIDDEN, scale=0.3),
            "back": normal(HIDDEN, 3 * HIDDEN, scale=0.3),
            "attention": normal(2 * HIDDEN, scale=0.3),
            "out": normal(2 * HIDDEN, scale=0.3),
            "offset": np.array([-1.0], np.float32),
        }

    def inputs(self, words: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gate inputs of both directions for a list of words, and the features they come from."""
        grams = self.p["char"][chars] * (chars > 0)[:, :, None]
        features = np.concatenate([self.p["word"][words] * (words > 0)[:, None], grams.sum(axis=1) / 3], axis=1)
        return features @ self.p["in"] + self.p["bias"], features

    def states(self, gates: np.ndarray, recurrent: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Hidden states for gate inputs of shape (time, window, 3 * hidden)."""
        state = np.zeros((gates.shape[1], HIDDEN), np.float32)
        states = np.empty((*gates.shape[:2], HIDDEN), np.float32)
        for t, given in enumerate(gates):
            own = state @ recurrent
            open_gates = 1 / (1 + np.exp(-(given[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])))
            keep, reset = open_gates[:, :HIDDEN], open_gates[:, HIDDEN:]
            fresh = np.tanh(given[:, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
            if trace is not None:
                trace.append((state, keep, reset, fresh, own[:, 2 * HIDDEN :]))
            state = fresh + keep * (state - fresh)
            states[t] = state
        return states

    def pool(self, gates: np.ndarray, present: np.ndarray, traces: tuple = (None, None)):
        """Window logits and what the backward pass needs; ``gates`` is (time, window, 6 * hidden)."""
        forth = self.states(gates[:, :, : 3 * HIDDEN], self.p["forth"], traces[0])
        back = self.states(gates[::-1, :, 3 * HIDDEN :], self.p["back"], traces[1])[::-1]
        both = np.concatenate([forth, back], axis=2)
        weight = np.exp(np.clip(both @ self.p["attention"], -30, 30)) * present
        weight /= weight.sum(axis=0) + 1e-9
        pooled = (weight[:, :, None] * both).sum(axis=0)
        return pooled @ self.p["out"] + self.p["offset"][0], both, weight, pooled

    def _through_time(self, trace: list, d_states: np.ndarray, name: str, grads: dict) -> np.ndarray:
        d_gates, d_next = np.empty((*d_states.shape[:2], 3 * HIDDEN), np.float32), np.float32(0)
        grads[name] = np.zeros_like(self.p[name])
        for t in range(len(trace) - 1, -1, -1):
            before, keep, reset, fresh, own = trace[t]
            d_state = d_states[t] + d_next
            d_fresh = d_state * (1 - keep) * (1 - fresh**2)
            d_keep = d_state * (before - fresh) * keep * (1 - keep)
            d_reset = d_fresh * own * reset * (1 - reset)
            d_gates[t] = np.concatenate([d_keep, d_reset, d_fresh], axis=1)
            d_own = np.concatenate([d_keep, d_reset, d_fresh * reset], axis=1)
            grads[name] += before.T @ d_own
            d_next = d_state * keep + d_own @ self.p[name].T
        return d_gates

    def gradients(self, ids: np.ndarray, words: np.ndarray, chars: np.ndarray, labels: np.ndarray) -> dict:
        """Gradients of the mean logistic loss for windows ``ids`` (time, window) of word numbers."""
        used, place = np.unique(ids, return_inverse=True)
        place = place.reshape(ids.shape)
        table, features = self.inputs(words[used], chars[used])
        traces: tuple[list, list] = ([], [])
        logits, both, weight, pooled = self.pool(table[place], ids > 0, traces)
        d_logit = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        grads = {"out": pooled.T @ d_logit, "offset": d_logit.sum(keepdims=True)}
        d_pooled = d_logit[:, None] * self.p["out"]
        towards = (both * d_pooled).sum(axis=2)
        d_energy = weight * (towards - (weight * towards).sum(axis=0))
        grads["attention"] = np.einsum("tb,tbh->h", d_energy, both)
        d_both = weight[:, :, None] * d_pooled + d_energy[:, :, None] * self.p["attention"]
        forth = self._through_time(traces[0], d_both[:, :, :HIDDEN], "forth", grads)
        back = self._through_time(traces[1], d_both[::-1, :, HIDDEN:], "back", grads)[::-1]
        flat = np.concatenate([forth, back], axis=2).reshape(-1, 6 * HIDDEN)
        order = np.argsort(place.ravel(), kind="stable")
        d_table = np.add.reduceat(flat[order], np.searchsorted(place.ravel()[order], np.arange(len(used))), axis=0)
        grads["in"], grads["bias"] = features.T @ d_table, d_table.sum(axis=0)
        d_features = d_table @ self.p["in"].T
        grads["word"], grads["char"] = np.zeros_like(self.p["word"]), np.zeros_like(self.p["char"])
        np.add.at(grads["word"], words[used], d_features[:, :EMBEDDING])
        np.add.at(grads["char"], chars[used], d_features[:, None, EMBEDDING:] / 3)
        grads["word"][0] = grads["char"][0] = 0
        return grads


def number_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(windows, text of each window, word buckets, character buckets); word 0 is padding."""
    known: dict[str, int] = {}
    windows, owner = [], []
    for row, split in enumerate(split_words(texts)):
        words = [known.setdefault(word, len(known) + 1) for word in split]
        for start in window_starts(len(words)):
            window = words[start : start + WINDOW]
            windows.append(window + [0] * (WINDOW - len(window)))
            owner.append(row)
    return np.array(windows, np.int32), np.array(owner), *word_features(["", *known])


def train(texts: list[str], labels: list[int], seed: int = 0, rounds: int = 6, steps: int = 60, batch: int = 256) -> Network:
    """Fit the network; the first round takes any window of a text, later ones its worst window."""
    network, random = Network(seed), np.random.default_rng(seed)
    if not texts:
        return network
    windows, owner, words, chars = number_words(texts)
    truth = np.array(labels, np.float32)
    first = np.searchsorted(owner, np.arange(len(texts)))
    counts = np.diff(np.append(first, len(owner)))
    groups = [rows for rows in (np.flatnonzero(truth == 1), np.flatnonzero(truth == 0)) if len(rows)]
    moments = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in network.p.items()}
    worst, done = None, 0
    for _ in range(rounds):
        for _ in range(steps):
            rows = np.concatenate([random.choice(g, batch // len(groups)) for g in groups])
            chosen = first[rows] + (random.random(len(rows)) * counts[rows]).astype(np.int64)
            if worst is not None:
                # Clean texts also show ordinary windows; a toxic text is only known to hold one bad one.
                chosen = np.where((truth[rows] == 1) | (random.random(len(rows)) < 0.5), worst[rows], chosen)
            grads = network.gradients(windows[chosen].T, words, chars, truth[rows])
            done += 1
            for name, grad in grads.items():
                mean, square = moments[name]
                mean += 0.1 * (grad - mean)
                square += 0.001 * (grad**2 - square)
                step = (mean / (1 - 0.9**done)) / (np.sqrt(square / (1 - 0.999**done)) + 1e-8)
                network.p[name] -= np.float32(0.01) * step
        parts = np.array_split(np.arange(len(words)), -(-len(words) // 16384))
        table = np.concatenate([network.inputs(words[part], chars[part])[0] for part in parts])
        logits = np.concatenate(
            [network.pool(table[part.T], part.T > 0)[0] for part in np.array_split(windows, -(-len(windows) // 1024))]
        )
        order = np.lexsort((-logits, owner))
        worst = order[first]
    return network


class Scorer:
    """Scores texts with a trained network, remembering the gate inputs of frequent words."""

    def __init__(self, network: Network):
        self.network = network
        self.forget()

    def forget(self, words: int = CACHED_WORDS) -> None:
        """Start anew with room for ``words`` words; memory is only taken up as they come."""
        self.known: dict[str, int] = {}
        empty = self.network.inputs(np.zeros(1, np.int64), np.zeros((1, CHAR_GRAMS), np.int64))[0]
        self.table = np.empty((max(words, CACHED_WORDS) + 1, empty.shape[1]), empty.dtype)
        self.table[0] = empty[0]

    def learn(self, words: list[str]) -> None:
        for at in range(0, len(words), LEARNED_WORDS):
            part, start = words[at : at + LEARNED_WORDS], len(self.known) + 1
            self.known.update(zip(part, range(start, start + len(part))))
            self.table[start : start + len(part)], _ = self.network.inputs(*word_features(part))

    def score(self, texts: list[str]) -> np.ndarray:
        """The highest window score of each text."""
        split = split_words(texts)
        every = set().union(*split)
        fresh = [word for word in every if word not in self.known]
        if len(self.known) + len(fresh) > CACHED_WORDS:
            self.forget(len(every))
            fresh = list(every)
        if fresh:
            self.learn(fresh)
        scores = []
        for words in split:
            ids = np.fromiter(map(self.known.__getitem__, words), np.int32, len(words))
            starts = np.array(window_starts(len(words)))
            padded = np.zeros(starts[-1] + WINDOW, np.int32)
            padded[: len(ids)] = ids
            scores.append(padded[starts[:, None] + np.arange(WINDOW)])
        owner = np.cumsum([0, *map(len, scores[:-1])])
        windows = np.concatenate(scores)
        logits = np.concatenate(
            [self.network.pool(self.table[part.T], part.T > 0)[0] for part in np.array_split(windows, -(-len(windows) // 1024))]
        )
        return np.maximum.reduceat(sigmoid(logits.astype(np.float64)), owner)


def fit(texts: DataFrame, labels: DataFrame, key: str, text: str, label: str, sample: int = 1500) -> Network:
    """Train on at most ``sample`` texts labelled 0 and as many labelled 1, chosen by a hash of ``key``.

    Rows whose text or label is NULL are left out. Without any rows the network is untrained.
    """
    rows = sample_texts(texts, key, text, label, sample, labels.filter(F.col(label).isin(0, 1)))
    return train([row[0] for row in rows], [row[1] for row in rows])


def toxicity_score(text: Column, network: Network) -> Column:
    """Toxicity (0 to 1) of a text, from all of it; NULL and blank texts are one empty window."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(network)
        for texts in batches:
            parts = (texts.slice(at, SCORED_TEXTS) for at in range(0, len(texts), SCORED_TEXTS))
            scores = [scorer.score(part.fill_null("").to_pylist()) for part in parts]
            yield pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return F.arrow_udf(score, DoubleType())(text)
