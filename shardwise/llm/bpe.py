"""BPE encoding and decoding by speculation.

For each word a greedy longest match proposes tokens. A sequence of tokens is the one that the
merge rules produce exactly when no merge would ever have joined symbols across one of its
boundaries, and that can be told from the two tokens beside the boundary alone. So all adjacent
pairs of a batch are tested together in numpy, and only words with a failing pair are merged
symbol by symbol. Each worker remembers the words it has met.

Works with tokenizer files (JSON of the ``tokenizers`` library) whose words end in a suffix and
whose white space is dropped: text can then be split at blanks before anything else.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shardwise.llm.arrow import Words, gather, map_slices

#: A worker forgets its words beyond this many.
REMEMBERED_WORDS = 600_000
#: Words up to this length are merged together in numpy, longer ones each with a heap.
SHORT = 32
#: Other letters are in composed form and stay one letter when lower-cased.
BEYOND_LATIN = re.compile("[\u0130\u0250-\U0010ffff]")
#: Byte-level models name bytes that don't print by characters from 256 on.
BYTE_NAMES = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
NEVER = np.iinfo(np.int64).max


class WordBpe:
    """The model of one tokenizer file."""

    def __init__(self, spec: str):
        tokenizer, parts = Tokenizer.from_str(spec), json.loads(spec)
        model = parts["model"]
        self.end = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not self.end:
            raise ValueError("a BPE model with an end-of-word suffix is needed")
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in parts.get("added_tokens", [])}
        self.ids: dict[str, int] = model["vocab"]
        self.size = 1 + max([*self.ids.values(), *self.special.values()])

        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.rank = np.full(self.size, -1, np.int64)
        self.left, self.right = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
        keys = np.empty(len(merges), np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            x, y, joined = self.ids[a], self.ids[b], self.ids[a + b]
            self.rank[joined], self.left[joined], self.right[joined] = rank, x, y
            keys[rank] = x * self.size + y
            self.merges[x, y] = rank, joined
        self.pair_rank = np.argsort(keys, kind="stable")
        self.pair_keys = keys[self.pair_rank]
        self.made_by = np.array([joined for _, joined in self.merges.values()])

        whole = np.ones(self.size, bool)
        made = np.flatnonzero(self.rank >= 0)
        whole[made] = self.compatible(self.left[made], self.right[made], self.rank[made])
        self.greedy = {token: i for token, i in self.ids.items() if whole[i]}
        self.longest = max(map(len, self.greedy))
        names = [""] * self.size
        for token, i in [*self.ids.items(), *self.special.items()]:
            names[i] = token
        encoded = [n.encode() + b" " for n in names]
        self.name_sizes = np.array([len(n) for n in encoded])
        self.name_starts = np.cumsum(self.name_sizes) - self.name_sizes
        self.name_bytes = np.frombuffer(b"".join(encoded), np.uint8)
        self.forget()

    def forget(self) -> None:
        self.words = Words()
        self.starts, self.counts, self.tokens = (np.zeros(0, np.int64) for _ in range(3))

    def _merge_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of the merge that joins a and b, NEVER if there is none."""
        key = np.where((a < 0) | (b < 0), -1, a * self.size + b)
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_rank[at], NEVER)

    def compatible(self, x: np.ndarray, y: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge, before merge number ``until``, joins the end of x with the start of y.

        Goes back in time: of the two symbols at the boundary, the one made last is replaced by
        the part of it that lies at the boundary. A merge of the two would have happened if it
        comes before both were built into larger symbols; of equal merges the leftmost is first.
        """
        x, y = x.copy(), y.copy()
        x_until = np.full(len(x), NEVER) if until is None else until.copy()
        y_until = x_until.copy()
        good, open_ = np.ones(len(x), bool), np.arange(len(x))
        while len(open_):
            a, b = x[open_], y[open_]
            merge = self._merge_of(a, b)
            joined = (merge < x_until[open_]) & (merge <= y_until[open_]) & (merge != NEVER)
            good[open_[joined]] = False
            a_made, b_made = self.rank[a], self.rank[b]
            go_on = ~joined & ((a_made >= 0) | (b_made >= 0))
            back_x, back_y = open_[go_on & (a_made > b_made)], open_[go_on & (a_made <= b_made)]
            x_until[back_x], y_until[back_y] = self.rank[x[back_x]], self.rank[y[back_y]]
            x[back_x], y[back_y] = self.right[x[back_x]], self.left[y[back_y]]
            open_ = open_[go_on]
        return good

    def propose(self, word: str) -> list[int] | None:
        """Longest tokens from left to right; None if the vocabulary lacks a symbol."""
        found, at, end = [], 0, len(word)
        while at < end:
            if end - at <= self.longest and (token := self.greedy.get(word[at:] + self.end)) is not None:
                found.append(token)
                return found
            for to in range(min(end - 1, at + self.longest), at, -1):
                if (token := self.greedy.get(word[at:to])) is not None:
                    break
            else:
                return None
            found.append(token)
            at = to
        return found

    def merge(self, word: str) -> list[int]:
        """The merge rules applied one by one, lowest first, then leftmost."""
        symbols = [self.ids.get(c) for c in word[:-1]] + [self.ids.get(word[-1] + self.end)]
        symbols = [s for s in symbols if s is not None]  # the model has no token for unknown symbols
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        queue = [(*self.merges[p], i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in self.merges]
        queue = [(rank, i, joined) for rank, joined, i in queue]
        heapq.heapify(queue)
        while queue:
            rank, i, joined = heapq.heappop(queue)
            j = after[i] if symbols[i] is not None else len(symbols)
            if j >= len(symbols) or self.merges.get((symbols[i], symbols[j])) != (rank, joined):
                continue
            symbols[i], symbols[j], after[i] = joined, None, after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(symbols) and (m := self.merges.get((symbols[a], symbols[b]))):
                    heapq.heappush(queue, (m[0], a, m[1]))
        return [s for s in symbols if s is not None]

    def merge_short(self, words: list[str]) -> list[list[int]]:
        """``merge`` for many short words at once: each round joins one pair in every word."""
        counts = np.array([len(w) for w in words])
        symbols = np.full((len(words), counts.max() + 1), -1, np.int64)
        for i, w in enumerate(words):
            symbols[i, : len(w)] = [self.ids[c] for c in w[:-1]] + [self.ids[w[-1] + self.end]]
        merge = self._merge_of(symbols[:, :-1], symbols[:, 1:])
        column, todo = np.arange(symbols.shape[1]), np.arange(len(words))
        while len(todo):
            at = merge[todo].argmin(axis=1)
            lowest = merge[todo, at]
            todo, at, lowest = todo[lowest != NEVER], at[lowest != NEVER], lowest[lowest != NEVER]
            if not len(todo):
                break
            symbols[todo, at] = self.made_by[lowest]
            keep = np.minimum(column + (column > at[:, None]), column[-1])
            symbols[todo] = np.take_along_axis(symbols[todo], keep, axis=1)
            merge[todo] = np.take_along_axis(merge[todo], np.minimum(keep[:, :-1], merge.shape[1] - 1), axis=1)
            merge[todo, -1] = NEVER
            merge[todo, at] = self._merge_of(symbols[todo, at], symbols[todo, at + 1])
            left = np.maximum(at - 1, 0)
            merge[todo, left] = self._merge_of(symbols[todo, left], symbols[todo, left + 1])
        return [[t for t in row if t >= 0] for row in symbols.tolist()]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Tokens of words as the pre-tokenizer returns them."""
        tokens = [self.propose(w) for w in words]
        counts = np.array([len(t) if t else 0 for t in tokens], np.int64)
        flat = np.fromiter((t for ts in tokens if ts for t in ts), np.int64, counts.sum())
        word = np.repeat(np.arange(len(words)), counts)
        pair = np.flatnonzero(word[1:] == word[:-1])
        keys, where = np.unique(flat[pair] * self.size + flat[pair + 1], return_inverse=True)
        good = self.compatible(keys // self.size, keys % self.size)[where]
        failed = np.unique(word[pair[~good]]).tolist()
        short = [i for i in failed if len(words[i]) <= SHORT]
        for at in range(0, len(short), 50_000):
            part = short[at : at + 50_000]
            for i, found in zip(part, self.merge_short([words[i] for i in part])):
                tokens[i] = found
        for i in [i for i in failed if len(words[i]) > SHORT] + np.flatnonzero(counts == 0).tolist():
            tokens[i] = self.merge(words[i])
        return tokens

    def _learn(self) -> None:
        """Encode the blank-separated strings met for the first time."""
        words = self.words
        pieces: dict[str, int] = {}
        parts: list[list[int]] = []  # for each string: piece numbers, or -1 - id for a special token
        for text in words.fresh:
            if (core := text.rstrip(".,")).isalpha() and not BEYOND_LATIN.search(core):
                found = [core.lower().encode().decode("latin-1").translate(BYTE_NAMES)]
                found += [text[len(core) :]] * (len(core) < len(text))
                parts.append([pieces.setdefault(p, len(pieces)) for p in found])
                continue
            own = []
            for part, special in self._specials(text):
                if special is not None:
                    own.append(-1 - special)
                elif part:
                    own.extend(pieces.setdefault(p, len(pieces)) for p, _ in self.split(self.normalize(part)))
            parts.append(own)
        words.fresh = []
        tokens = self.encode_words(list(pieces))
        found = [[t for p in own for t in (tokens[p] if p >= 0 else (-1 - p,))] for own in parts]
        counts = np.array([len(f) for f in found], np.int64)
        self.starts = np.r_[self.starts, len(self.tokens) + np.cumsum(counts) - counts]
        self.counts = np.r_[self.counts, counts]
        self.tokens = np.r_[self.tokens, np.fromiter((t for f in found for t in f), np.int64, counts.sum())]

    def _specials(self, text: str):
        """The text cut at special tokens, which the text may spell out."""
        while hits := [(text.index(s), -len(s), s) for s in self.special if s in text]:
            at, _, token = min(hits)
            yield text[:at], None
            yield "", self.special[token]
            text = text[at + len(token) :]
        yield text, None

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after the other, and the offsets of each text."""
        if len(self.words) > REMEMBERED_WORDS:
            self.forget()
        words, per_text = self.words.number(texts)
        if self.words.fresh:
            self._learn()
        counts = self.counts[words]
        ids = self.tokens[gather(self.starts[words], counts)]
        ends = np.r_[0, np.cumsum(counts)][np.cumsum(per_text)]
        return ids.astype(np.int32), np.r_[0, ends]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The tokens' names with blanks between them, as a tokenizer without a decoder joins them."""
        sizes = self.name_sizes[ids]
        data = self.name_bytes[gather(self.name_starts[ids], sizes)].tobytes()
        ends = np.r_[0, np.cumsum(sizes)][offsets].tolist()
        return [data[a : b - 1].decode() if b > a else "" for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def load(spec: str) -> WordBpe:
    return WordBpe(spec)


def read_spec(path: str) -> str:
    """The tokenizer file, read where the job starts; executors get its contents (a few MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the column ``ids``, the token ids of each whole text.

    Null and empty texts have no ids. Rows are independent, so repeated rows and ids stay as
    they are. A column already called ``ids`` is replaced.
    """
    spec = read_spec(tokenizer_file)
    docs = docs.drop(ids)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, offsets = load(spec).encode(batch.column(text).to_pylist())
        column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found, pa.int32()))
        return pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, ids])

    return map_slices(docs, work, _with(docs, f"{ids} array<int>"), text, end=lambda: load(spec).forget())


def decode(docs: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the column ``text``, decoded from the token ids; null ids give an empty text."""
    from shardwise.workspace import ensure_importable

    spec = read_spec(tokenizer_file)
    docs = docs.drop(text)
    ensure_importable(docs.sparkSession)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                lists = [x or [] for x in part.column(ids).to_pylist()]
                offsets = np.r_[0, np.cumsum([len(x) for x in lists])].astype(np.int64)
                flat = np.fromiter((t for x in lists for t in x), np.int64, offsets[-1])
                decoded = pa.array(load(spec).decode(flat, offsets), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*part.schema.names, text])

    return docs.mapInArrow(run, _with(docs, f"{text} string"))


def _with(df: DataFrame, column: str) -> str:
    """The schema of ``df`` with one more column."""
    name, kind = column.split(" ", 1)
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields), f"`{name}` {kind}"])
