"""Language of documents, also where writers switch between languages.

A linear-chain conditional random field labels every word. Features of a word are its prefixes,
suffixes, character n-grams and the word itself; learned transitions say how readily the language
changes from one word to the next. The forward-backward algorithm gives each word's probabilities,
and a document's language is the one with the largest share of its words.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardwise.llm.arrow import Words, gather, map_slices, rows_of
from shardwise.llm.characters import LENGTH, matrix, subsequences

#: The model is fitted on excerpts of so many words from so many documents of each language.
SAMPLE_DOCS, EXCERPT = 1500, 24
#: Characters of the parts of longer words, as in scripts without blanks, and what neighbours share.
PART, OVERLAP = LENGTH - 2, 3
#: Words of long texts that are read one after the other; messages between such stretches are exact.
STRETCH = 256
UNKNOWN = "und"
_BITS = 16
_REMEMBERED = 300_000


def _features(words: list[str]) -> np.ndarray:
    chars = matrix(words)
    word = np.zeros(len(words), np.uint32)
    for i in range(LENGTH):
        word = (word ^ chars[:, i]) * np.uint32(0x01000193)
    lexicon = 1 + (word ^ word >> np.uint32(13)) % np.uint32((1 << _BITS) - 1)
    return np.hstack([subsequences(chars, (1,), _BITS), subsequences(chars, (1, 2), _BITS), subsequences(chars, (1, 2, 3), _BITS), lexicon[:, None]]).astype(np.int32)


def _letters(word: str) -> str:
    return word.lower() if word.isalpha() else "".join(filter(str.isalpha, word)).lower()


def _parts(word: str) -> list[str]:
    """The word, or if it is long, overlapping parts that cover it; each is labelled by itself."""
    return [word] if len(word) <= PART else [word[i : i + PART] for i in range(0, len(word) - OVERLAP, PART - OVERLAP)]


def _marginals(likely: np.ndarray, change: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probabilities of the labels in chains (chain, place, label), and the messages from before and after."""
    forward, backward = np.empty_like(likely), np.ones_like(likely)
    forward[:, 0] = likely[:, 0]
    for t in range(1, likely.shape[1]):
        before = forward[:, t - 1]
        forward[:, t] = (before / before.sum(1, keepdims=True)) @ change * likely[:, t]
    for t in range(likely.shape[1] - 2, -1, -1):
        after = (likely[:, t + 1] * backward[:, t + 1]) @ change.T
        backward[:, t] = np.where(real[:, t + 1, None], after / after.sum(1, keepdims=True), 1)
    both = forward * backward
    both /= both.sum(2, keepdims=True)
    return both, forward, likely * backward


def _changes(forward: np.ndarray, after: np.ndarray, change: np.ndarray, real: np.ndarray) -> np.ndarray:
    """How often each label is expected to follow each other one, from what ``_marginals`` returns."""
    expected = np.zeros_like(change)
    for t in range(forward.shape[1] - 1):
        before, then = forward[:, t], after[:, t + 1]
        whole = ((before @ change) * then).sum(1)
        expected += change * ((before * (real[:, t + 1] / whole)[:, None]).T @ then)
    return expected


def _scaled(rows: np.ndarray) -> np.ndarray:
    """``rows`` with a sum of 1 each; for short rows a product is the fastest way to add them up."""
    return rows / (rows @ np.ones((rows.shape[1], 1), rows.dtype))


def _along_texts(likely: np.ndarray, lengths: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Probabilities of the labels for the words of whole texts, which follow each other in ``likely``.

    All texts are read side by side, a word of each at a time, and long ones as several stretches.
    What a stretch makes of any message that enters it is a matrix; with these, messages pass from
    stretch to stretch first, so the result is that of reading each text from end to end.
    """
    stretches = -(-lengths // STRETCH)
    text = rows_of(stretches)
    place = STRETCH * gather(np.zeros_like(stretches), stretches)
    first, sizes = (np.cumsum(lengths) - lengths)[text] + place, np.minimum(lengths[text] - place, STRETCH)
    opens = place == 0
    order = np.argsort(-sizes, kind="stable")
    steps = np.arange(sizes.max(initial=0))
    active = [order[:n] for n in np.searchsorted(-sizes[order], -steps)]  # the stretches that go on
    before, after = _between_stretches(likely, change, first, opens, active, stretches)

    forward, backward = likely.copy(), np.ones_like(likely)
    for t, some in enumerate(active):
        now = first[some] + t
        own = (forward[now - 1] if t else before[some]) @ change * likely[now]
        if t == 0:
            own[opens[some]] = likely[now[opens[some]]]
        forward[now] = _scaled(own)
    backward[first + sizes - 1] = after
    for t in steps[-2::-1]:
        now = first[active[t + 1]] + t
        own = (likely[now + 1] * backward[now + 1]) @ change.T
        backward[now] = _scaled(own)
    return _scaled(forward * backward)


def _between_stretches(likely: np.ndarray, change: np.ndarray, first: np.ndarray, opens: np.ndarray, active: list[np.ndarray], stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each stretch the message from the word before it, and the one its last word gets from behind."""
    labels = len(change)
    before, after = np.ones((2, len(first), labels), likely.dtype)
    if stretches.max(initial=0) < 2:
        return before, after
    joined = stretches[rows_of(stretches)] > 1
    passed = np.tile(np.eye(labels, dtype=likely.dtype), (len(first), 1, 1))
    for t, some in enumerate(active):
        some = some[joined[some]]
        own = (passed[some].reshape(-1, labels) @ change).reshape(-1, labels, labels)
        if t == 0:
            own[opens[some]] = 1  # nothing comes before a text
        own *= likely[first[some] + t][:, None]
        passed[some] = _scaled(own.reshape(len(some), -1)).reshape(own.shape)
    begin = np.cumsum(stretches) - stretches
    for number in range(1, stretches.max()):
        at = begin[stretches > number] + number
        own = np.einsum("ij,ijk->ik", before[at - 1], passed[at - 1])
        before[at] = _scaled(own)
    for number in range(stretches.max() - 1, 0, -1):
        at = begin[stretches > number] + number
        own = np.einsum("ijk,ik->ij", passed[at], after[at])
        after[at - 1] = _scaled(own)
    return before, after


@dataclass
class Model:
    labels: list[str]
    weights: np.ndarray
    change: np.ndarray
    words: Words = field(default_factory=Words)
    known: np.ndarray | None = None
    #: For each known word its first part and how many it has; for each part its length and the
    #: distance to what follows it.
    parts: np.ndarray | None = None
    sizes: np.ndarray | None = None

    def __getstate__(self):
        return {"labels": self.labels, "weights": self.weights, "change": self.change, "words": Words(), "known": None}

    def forget(self) -> None:
        """Give up the memory of words met so far."""
        self.words, self.known, self.parts, self.sizes = Words(), None, None, None

    def scores(self, words: list[str]) -> np.ndarray:
        """Per word how likely each label makes it (the largest is 1); 0 for words without letters."""
        words = [_letters(w) for w in words]
        scores = np.concatenate([self.weights[_features(words[i : i + 20_000])].sum(1) for i in range(0, len(words), 20_000)] or [np.zeros((0, len(self.labels)))])
        scores = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30)) if len(words) else scores
        scores[[not w for w in words]] = 0
        return scores.astype(np.float32)

    def labelled(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each word with letters its text, begin and end, and the probability of each language."""
        if self.known is None or len(self.words) > _REMEMBERED:
            self.words, self.known = Words(), np.zeros((0, len(self.labels)), np.float32)
            self.parts, self.sizes = np.zeros((0, 2), np.int64), np.zeros((0, 2), np.int64)
        numbers, counts = self.words.number(texts)
        if self.words.fresh:
            parts = [_parts(w) for w in self.words.fresh]
            many = np.array([len(p) for p in parts])
            self.parts = np.concatenate([self.parts, np.stack([len(self.known) + np.cumsum(many) - many, many], 1)])
            sizes = [(len(p), len(p) + 1 if p is own[-1] else PART - OVERLAP) for own in parts for p in own]
            self.sizes = np.concatenate([self.sizes, np.array(sizes)])
            self.known = np.concatenate([self.known, self.scores([p for own in parts for p in own])])
            self.words.fresh = []
        first, many = self.parts[numbers].T
        rows, text = gather(first, many), rows_of(counts)[rows_of(many)]
        length, distance = self.sizes[rows].T
        begin = np.cumsum(distance) - distance
        if len(text):
            begin = begin - begin[np.searchsorted(text, text)]
        likely = self.known[rows]
        real = likely[:, 0] > 0  # no label is ruled out for a word with letters
        likely, text, begin, end = likely[real], text[real], begin[real], (begin + length)[real]
        found = _along_texts(likely, np.bincount(text, minlength=len(texts)), np.exp(self.change).astype(np.float32))
        return text, begin, end, found

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """For each text the expected share of its words in each language; 0 without letters."""
        text, _, _, found = self.labelled(texts)
        return _shares(text, found, len(texts))

    def spans(self, text: np.ndarray, begin: np.ndarray, end: np.ndarray, found: np.ndarray, texts: int) -> pa.Array:
        """For each text the runs of words that are most likely in the same language."""
        label = found.argmax(1)
        new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(label, prepend=-1) != 0))
        last = np.append(new[1:], len(text))[: len(new)] - 1
        # Parts of a long word overlap; a span ends where the next one begins.
        ends = end[last]
        same = text[new[1:]] == text[new[:-1]]
        ends[:-1] = np.where(same, np.minimum(ends[:-1], begin[new[1:]]), ends[:-1])
        fields = [pa.array(begin[new], pa.int32()), pa.array(ends, pa.int32()), pa.array(np.array(self.labels, object)[label[new]], pa.string())]
        offsets = np.append(0, np.cumsum(np.bincount(text[new], minlength=texts)))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "end", "lang"]))


def _shares(text: np.ndarray, found: np.ndarray, texts: int) -> np.ndarray:
    total = np.stack([np.bincount(text, found[:, i], texts) for i in range(found.shape[1])], 1)
    return total / np.maximum(np.bincount(text, minlength=texts), 1)[:, None]


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", sample_docs: int = SAMPLE_DOCS, rounds: int = 60, seed: int = 0) -> Model:
    """Train on about ``sample_docs`` documents of each language, chosen by a hash of the text.

    An excerpt of each is used, from a random place. Half of the training chains are two excerpts
    joined, so that changes of language occur. Rows without text or language are left out; without
    any others the model has no labels.
    """
    docs = docs.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = {r[0]: r[1] for r in docs.groupBy(lang).count().collect()}
    if not counts:
        return Model([], np.zeros((1 << _BITS, 0), np.float32), np.zeros((0, 0)))
    chance = F.element_at(F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, sample_docs / n)))), F.col(lang))
    draw = F.pmod(F.xxhash64(F.lit(seed), text), F.lit(1 << 20)) / (1 << 20)
    words = F.split(text, r"\s+")
    start = 1 + F.pmod(F.xxhash64(text), F.greatest(F.size(words) - EXCERPT, F.lit(1)))
    rows = docs.filter(draw < chance).select(F.slice(words, start.cast("int"), EXCERPT).alias("words"), F.col(lang).alias("lang")).distinct().collect()
    labels = sorted(counts)
    random = np.random.default_rng(seed)
    excerpts = [([p for w in r["words"] for p in _parts(w) if _letters(p)][:EXCERPT], labels.index(r["lang"])) for r in sorted(rows, key=lambda r: (r["lang"], r["words"]))]
    excerpts = [e for e in excerpts if e[0]]
    random.shuffle(excerpts)
    half = len(excerpts) // 3 * 2
    chains = [[a, b] for a, b in zip(excerpts[:half:2], excerpts[1:half:2])] + [[e] for e in excerpts[half:]]

    number = Words()
    size = (len(chains), 2 * EXCERPT)
    word, label, real = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size, bool)
    for i, chain in enumerate(chains):
        own = [(number[_letters(w)], y) for part, y in chain for w in part]
        word[i, : len(own)], label[i, : len(own)], real[i, : len(own)] = *zip(*own), True
    features = _features(number.fresh)
    weights = np.zeros((1 << _BITS, len(labels)))
    change = np.zeros((len(labels), len(labels)))
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, change)]
    truth = np.eye(len(labels))[label]
    seen = np.zeros_like(change)
    np.add.at(seen, (label[:, :-1][real[:, 1:]], label[:, 1:][real[:, 1:]]), 1)
    for step in range(1, rounds + 1):
        scores = weights[features].sum(1)
        likely = np.where(real[:, :, None], np.exp(scores - scores.max(1, keepdims=True))[word] + 1e-12, 1)
        found, *messages = _marginals(likely, np.exp(change), real)
        pairs = _changes(*messages, np.exp(change), real)
        error = (found - truth)[real]
        per_word = np.stack([np.bincount(word[real], error[:, i], len(features)) for i in range(len(labels))], 1)
        flat = features.ravel()
        slope = np.stack([np.bincount(flat, np.repeat(per_word[:, i], features.shape[1]), 1 << _BITS) for i in range(len(labels))], 1)
        for parameter, gradient, (mean, square) in zip((weights, change), (slope + 0.1 * weights, pairs - seen + change), moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            parameter -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights[0] = 0
    return Model(labels, weights.astype(np.float32), change)


def predict(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score``, the share of the text in that language, and ``spans``:
    ``start, end`` (in code points) and ``lang`` of each passage in one language.

    Null texts and texts without a letter are ``und`` with score 0, and so are all if the model has
    no labels. Columns of those names are replaced; rows are independent of each other.
    """
    docs = docs.drop("lang_pred", "score", "spans")
    if not model.labels:
        nothing = F.array().cast("array<struct<start:int,end:int,lang:string>>")
        return docs.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), nothing.alias("spans"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few hundred KB for each language

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = shared.value.labelled(batch.column(text).to_pylist())
        shares = _shares(words[0], words[-1], batch.num_rows)
        spans = shared.value.spans(*words, batch.num_rows)
        best = shares.argmax(1)
        labels = np.array([*shared.value.labels, UNKNOWN], object)[np.where(shares.any(1), best, -1)]
        return pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(labels, pa.string()), pa.array(np.clip(shares[np.arange(len(best)), best].astype(float), 0, 1)), spans], [*batch.schema.names, "lang_pred", "score", "spans"]
        )

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields), "lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"])
    return map_slices(docs, work, schema, text, 1 << 20, end=lambda: shared.value.forget())


def with_known_language(docs: DataFrame, model: Model | None = None) -> DataFrame:
    """``docs`` without those in no language, such as texts without letters.

    Texts in several languages stay, however small the share of each. Without a ``model``, one is
    fitted to the documents' own ``lang``; if they have none, all texts with a letter stay.
    """
    model = model or fit(docs)
    if not model.labels:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return predict(docs, model).filter(F.col("lang_pred") != UNKNOWN).select(docs.columns)
