"""Toxicity of documents by a support vector machine on a string kernel.

Two passages are similar when they share subsequences of three letters. Up to two other letters may
lie between neighbours, at a discount for each, and blanks and punctuation don't count, so an insult
is still known when spelled with any of them in between. Passages are all runs of neighbouring words
up to ``LONGEST`` letters: abuse made of several harmless words is learned as well as an insult.
Longer words, as in scripts without blanks, are read as a series of short ones. A document is as
toxic as its worst passage.

Labels say only that a document is toxic, not where. Training therefore alternates between picking
the worst passage of each toxic document and separating these from the passages of clean ones. The
kernel is approximated by similarities to a few landmark passages (the Nystroem method), which
makes the machine linear: scoring takes one table lookup per subsequence, and running totals of
these give every passage's score.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardwise.llm.arrow import gather, map_slices, rows_of
from shardwise.workspace import freeze

#: The model is fitted on about so many documents of each label, of up to so many characters.
SAMPLE_DOCS, SAMPLE_CHARS = 2500, 20_000
LANDMARKS = 160
#: Letters of a passage, and of the parts of words that are longer than that.
LONGEST, PART = 22, 4
_BITS = 17
#: Distances of the second and third letter, and what such a subsequence counts.
_STEPS = {(a, b): 0.5 ** (b - 2) for b in range(2, 7) for a in range(max(1, b - 3), min(3, b - 1) + 1)}
_REACH = 6
#: Stand for the begin and the end of a passage, next to its first and last two letters.
_BEGIN, _END = np.array([1], np.uint32), np.array([2], np.uint32)
#: Length of a passage's subsequences as a vector, by its number of letters.
_NORM = np.sqrt([max(min(n, 2) + sum(w * w * max(0, n - b) for (_, b), w in _STEPS.items()), 1) for n in range(LONGEST + 1)]).astype(np.float32)
#: Texts are scored in groups of about so many characters, which stay in the processor's cache.
_GROUP = 1 << 17


@cache
def _is_letter() -> np.ndarray:
    """For each code point whether it is read: all but blanks, punctuation and control characters.
    The sign @ often stands for a letter."""
    return np.array([chr(i) == "@" or unicodedata.category(chr(i))[0] not in "ZPC" for i in range(sys.maxunicode + 1)])


def _hash(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    found = first * np.uint32(0x9E3779B1) + second * np.uint32(0x85EBCA6B) + third * np.uint32(0xC2B2AE35)
    return (found ^ found >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - _BITS)


def _groups(texts: list[str]) -> Iterator[slice]:
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= _GROUP or i == len(texts) - 1:
            yield slice(begin, i + 1)
            begin, size = i + 1, 0


class Passages:
    """The letters of some texts, where words begin in them, and the text of each word."""

    def __init__(self, texts: list[str]):
        texts = [t.lower() for t in texts]
        chars = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.array([len(t) + 1 for t in texts])
        places = np.flatnonzero(_is_letter()[chars])
        begins = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        text = np.searchsorted(np.cumsum(sizes), places[begins], "right")
        length = np.diff(begins, append=len(places))
        parts = np.where(length > LONGEST, -(-length // PART), 1)
        self.letters = np.append(chars[places], np.zeros(LONGEST + _REACH, np.uint32))
        self.bounds = np.append(begins[rows_of(parts)] + PART * gather(np.zeros_like(parts), parts), len(places))
        self.text = text[rows_of(parts)]

    def runs(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For 1, 2, ... words: the words that begin such a passage, and its number of letters."""
        words, count = np.arange(len(self.text)), 1
        while len(words):
            sizes = self.bounds[words + count] - self.bounds[words]
            short = (sizes <= LONGEST) & (self.text[words + count - 1] == self.text[words])
            words, sizes = words[short], sizes[short]
            yield count, words, sizes
            count += 1
            words = words[words + count <= len(self.text)]

    def best(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest score of the passages that begin with each word, and their letters."""
        letters, width = self.letters, len(self.letters) - _REACH
        totals = {}
        for (a, b), weight in _STEPS.items():
            found = table[_hash(letters[:width], letters[a : a + width], letters[b : b + width])] * np.float32(weight)
            totals[b] = totals[b] + found if b in totals else found
        totals = {b: np.cumsum(np.append(np.zeros(1, np.float32), t), dtype=np.float64) for b, t in totals.items()}
        begins, ends = self.bounds[:-1], self.bounds[1:]
        begin = table[_hash(_BEGIN, letters[begins], letters[begins + 1])]
        end = table[_hash(letters[ends - 2], letters[ends - 1], _END)]
        alone = table[_hash(_BEGIN, letters[begins], _END)]
        best, size = np.full(len(begins), -np.inf, np.float32), np.ones(len(begins), np.int64)
        for count, words, sizes in self.runs():
            first = begins[words]
            score = np.where(sizes > 1, begin[words] + end[words + count - 1], alone[words])
            for b, total in totals.items():
                score = score + total[first + np.maximum(sizes - b, 0)] - total[first]
            score = score / _NORM[sizes]
            better = score > best[words]
            best[words[better]], size[words[better]] = score[better], sizes[better]
        return best, size

    def rows(self, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The letters of passages, one per row, 0 beyond its end."""
        place = np.arange(LONGEST + _REACH)
        return np.where(place < sizes[:, None], self.letters[np.minimum(self.bounds[words][:, None] + place, len(self.letters) - 1)], 0).astype(np.uint32)


def _subsequences(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed subsequences of each passage and their normalised weights."""
    sizes, own = (rows > 0).sum(1), np.arange(len(rows))
    begin = _hash(_BEGIN, rows[:, 0], np.where(sizes > 1, rows[:, 1], _END))
    found, weights = [begin[:, None], _hash(rows[own, sizes - 2], rows[own, sizes - 1], _END)[:, None]], [np.ones((len(rows), 1)), (sizes > 1)[:, None]]
    for (a, b), weight in _STEPS.items():
        width = LONGEST - b
        found.append(_hash(rows[:, :width], rows[:, a : a + width], rows[:, b : b + width]))
        weights.append(weight * (rows[:, b : b + width] > 0))
    return np.hstack(found).astype(np.int32), (np.hstack(weights) / _NORM[sizes][:, None]).astype(np.float32)


def _weigh(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sums over each passage's subsequences of the rows of ``table``."""
    return np.concatenate([np.einsum("ij,ijk->ik", weights, table[found]) for i in range(0, len(rows), 200) for found, weights in [_subsequences(rows[i : i + 200])]])


@dataclass
class Model:
    table: np.ndarray
    bias: float
    slope: float = 1.0
    centre: float = 0.0

    def worst(self, texts: list[str | None]) -> np.ndarray:
        """The highest score among the passages of each text; -10 for texts without letters."""
        texts, result = [t or "" for t in texts], np.full(len(texts), -10.0)
        for group in _groups(texts):
            passages = Passages(texts[group])
            if len(passages.text):
                first = np.flatnonzero(np.diff(passages.text, prepend=-1))
                result[group.start + passages.text[first]] = np.maximum.reduceat(passages.best(self.table)[0], first) + self.bias
        return result

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (self.worst(texts) - self.centre), -30, 30)))


def _separate(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge), both classes counting alike."""
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    w, mean, square = np.zeros(x.shape[1]), np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for step in range(1, steps + 1):
        gap = np.maximum(1 - y * (x @ w), 0)
        slope = -2 * x.T @ (share * y * gap) + penalty * w
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w


def _landmark_table(landmarks: np.ndarray) -> np.ndarray:
    """For each subsequence its weight in each landmark: passages times this are kernel values."""
    found, weights = _subsequences(landmarks)
    table = np.zeros((1 << _BITS, len(landmarks)), np.float32)
    np.add.at(table, (found, np.arange(len(landmarks))[:, None]), weights)
    return table


def _names(passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for the letters of every passage, its first word and its size."""
    keys, words, sizes = [], [], []
    code = np.zeros((LONGEST + 1, len(passages.text)), np.uint64)
    for i in range(LONGEST):
        code[i + 1] = (code[i] ^ passages.letters[passages.bounds[:-1] + i]) * np.uint64(0x9E3779B97F4A7C15)
        code[i + 1] ^= code[i + 1] >> np.uint64(29)
    for _, first, size in passages.runs():
        keys.append(code[size, first]), words.append(first), sizes.append(size)
    return np.concatenate(keys), np.concatenate(words), np.concatenate(sizes)


def _telling(toxic: list[Passages], clean: list[Passages]) -> np.ndarray:
    """Of each toxic document the passage that most toxic documents have and no clean one."""
    named = [_names(p) for p in toxic]
    known, counts = np.unique(np.concatenate([np.unique(keys) for keys, *_ in named]), return_counts=True)
    harmless = np.zeros(len(known))
    for passages in clean:
        keys = np.unique(_names(passages)[0])
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        harmless[at[known[at] == keys]] += 1
    value = counts / (1 + 20 * harmless)
    best = [int(value[np.searchsorted(known, keys)].argmax()) for keys, *_ in named]
    return np.concatenate([p.rows(words[[i]], sizes[[i]]) for p, (_, words, sizes), i in zip(toxic, named, best)])


def train(toxic: list[list[str]], clean: list[list[str]], landmarks: int = LANDMARKS, rounds: int = 3, seed: int = 0) -> Model:
    """A model from toxic and clean documents, each a list of its words, or longer parts, in order.

    Without letters in documents of both kinds nothing can be learned: every score is then near 0.
    """
    random = np.random.default_rng(seed)
    toxic, clean = ([p for words in docs for p in [Passages([" ".join(words)])] if len(p.text)] for docs in (toxic, clean))
    if not toxic or not clean:
        return Model(np.zeros(1 << _BITS, np.float32), -10.0)
    worst = _telling(toxic, clean)
    usual = []
    for p in clean:
        for count, words, sizes in p.runs():
            if len(words):
                some = random.integers(0, len(words), 1 + 2 * (count == 1))
                usual.append(p.rows(words[some], sizes[some]))
    usual = np.unique(np.concatenate(usual), axis=0)
    negative = usual[random.permutation(len(usual))[:15_000]]
    for _ in range(rounds):
        # What clean documents have as well can't be what makes a document toxic.
        harmless = {row.tobytes() for row in negative}
        own = np.array([row.tobytes() not in harmless for row in worst])
        worst = worst[own] if own.any() else worst
        distinct, counts = np.unique(worst, axis=0, return_counts=True)
        chosen = distinct[np.argsort(-counts, kind="stable")[: landmarks // 2]]
        chosen = np.concatenate([chosen, negative[: landmarks - len(chosen)]])
        table = _landmark_table(chosen)
        values, vectors = np.linalg.eigh(_weigh(table, chosen).astype(float))
        keep = values > 1e-3
        root = vectors[:, keep] / np.sqrt(values[keep])
        rows = np.concatenate([worst, negative])
        x = np.hstack([_weigh(table, rows) @ root, np.ones((len(rows), 1))])
        w = _separate(x, np.r_[np.ones(len(worst)), -np.ones(len(negative))])
        model = Model((table @ (root @ w[:-1])).astype(np.float32), float(w[-1]))
        hardest, worst, highest = [], [], [[], []]
        for kind, docs in enumerate((toxic, clean)):
            for p in docs:
                scores, sizes = p.best(model.table)
                top = np.argsort(-scores, kind="stable")[: 1 + 4 * kind]
                highest[kind].append(scores[top[0]] + model.bias)
                (hardest if kind else worst).append((scores[top], p.rows(top, sizes[top])))
        worst = np.concatenate([rows for _, rows in worst])
        scores, hardest = (np.concatenate(part) for part in zip(*hardest))
        hardest = np.unique(hardest[np.argsort(-scores, kind="stable")[:10_000]], axis=0)
        negative = np.concatenate([hardest, usual[random.permutation(len(usual))[:10_000]]])
        negative = negative[random.permutation(len(negative))]
    highest = [np.array(scores) for scores in highest]
    cuts = np.quantile(np.concatenate(highest), np.linspace(0, 1, 401))
    right = [(highest[0] >= c).mean() + (highest[1] < c).mean() for c in cuts]
    best = np.flatnonzero(np.array(right) >= max(right) - 1e-9)
    model.centre = float((cuts[best[0] - 1 if best[0] else 0] + cuts[best[-1]]) / 2)
    model.slope = 4 / max(float(np.median(highest[0]) - model.centre), 1e-3)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", label: str = "toxic", sample_docs: int = SAMPLE_DOCS, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` for about ``sample_docs`` ids of each label, with the label.

    Ids are chosen by their hash from the narrow table of labels and sent to the texts, which
    are read once and never shuffled. Labels without an id, or other than 0 and 1, are left out.
    """
    labels = labels.select(doc_id, label).filter(F.col(doc_id).isNotNull() & F.col(label).isin(0, 1))
    counts = {r[0]: r[1] for r in labels.groupBy(F.col(label).cast("int")).count().collect()}
    draw = F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 20)) / (1 << 20)
    chance = F.when(F.col(label) == 1, sample_docs / counts.get(1, 1)).otherwise(sample_docs / counts.get(0, 1))
    chosen = labels.filter(draw < chance).distinct()  # twice sample_docs ids, more or less
    return freeze(docs.drop(label).join(F.broadcast(chosen), doc_id))


def fit(docs: DataFrame, text: str = "text", label: str = "toxic", sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS, seed: int = 0) -> Model:
    """Train on about ``sample_docs`` documents of each label (1: toxic, 0: clean), chosen by a hash
    of the text and each text once. Rows without text or label, and longer texts, are left out.
    Without documents of both kinds the model scores every text near 0."""
    docs = docs.filter(F.col(text).isNotNull() & F.col(label).isin(0, 1) & (F.char_length(text) <= sample_chars))
    counts = {r[0]: r[1] for r in docs.groupBy(F.col(label).cast("int")).count().collect()}
    if len(counts) < 2:
        return train([], [])
    draw = F.pmod(F.xxhash64(F.lit(seed), text), F.lit(1 << 20)) / (1 << 20)
    chance = F.when(F.col(label) == 1, sample_docs / counts[1]).otherwise(sample_docs / counts[0])
    rows = docs.filter(draw < chance).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).distinct().collect()
    of = {y: [[t] for t in sorted(r["text"] for r in rows if r["label"] == y)] for y in (0, 1)}
    return train(of[1], of[0], seed=seed)


def predict(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` from 0 to 1; from 0.5 on a document is likely toxic.

    Null and empty texts score close to 0. An own column called score is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one table of fixed size

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.score(batch.column(text).to_pylist()))], [*batch.schema.names, "score"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields), "score double"])
    return map_slices(docs, work, schema, text, 4 << 20)
