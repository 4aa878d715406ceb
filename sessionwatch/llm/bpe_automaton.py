"""Byte-level BPE by a deterministic automaton that is compiled from the merges.

The automaton first reads tokens and accepts exactly the sequences that merging
can leave.  It starts with single bytes, any of which may follow any other.  The
gadget of a merge (u, v) takes the arc v away after u, and adds an arc for the new
token uv wherever u could be read; after uv comes what could follow v.

For encoding, the same automaton is read byte by byte.  Each prefix of a word has
one accepted tokenization, so a state can name its last token, and walking back
over these names from the word's end gives the ids.  Transitions over bytes are
worked out when first needed and then looked up in a table of bounded size.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from operator import getitem

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .common import prepare_python
from .word_cache import WordCache

MOST_STATES = 200_000


@dataclass
class Vocabulary:
    """Token bytes by id, merges as pairs of ids with the id they make, and special strings."""

    tokens: dict[int, bytes]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]


def vocabulary_file(tokenizer_dir: str | None = None) -> str:
    """The English byte-level vocabulary in the given folder, or in the one that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> Vocabulary:
    """Read a local tokenizer file in JSON with a byte-level BPE model."""
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    letters, ids = byte_letters(), data["model"]["vocab"]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
    special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
    tokens = {i: bytes(letters[c] for c in x) for x, i in ids.items() if x not in special}
    return Vocabulary(tokens | {i: x.encode() for x, i in special.items()},
                      [(ids[a], ids[b], ids[a + b]) for a, b in pairs], special)


class TokenAutomaton:
    """Which token may follow which, after all merge gadgets.

    Rows and columns of the transition table are inherited: a new token is
    read where its left half was, and is followed by what its right half was,
    each as of the time of its merge.  So the gadgets store one removed arc
    and two links each, and ``follows`` walks the links.
    """

    def __init__(self, vocabulary: Vocabulary):
        made = {u for _, _, u in vocabulary.merges}
        if len(made) < len(vocabulary.merges):
            raise ValueError("two merges make the same token")
        special = set(vocabulary.special.values())
        self.time = {i: 0 for i in vocabulary.tokens if i not in made and i not in special}
        self.halves: dict[int, tuple[int, int]] = {}
        self.removed: dict[tuple[int, int], int] = {}
        dead = set()
        for time, (left, right, token) in enumerate(vocabulary.merges, 1):
            if left in dead or right in dead or not self.follows(left, right):
                dead.add(token)  # Earlier merges never leave the two side by side.
            self.removed[left, right] = self.time[token] = time
            self.halves[token] = left, right
        self.live = [i for i in self.time if i not in dead]

    def follows(self, first: int, second: int) -> bool:
        """Whether merging can leave ``second`` right after ``first``."""
        time, removed, before = self.time, self.removed, len(self.time) + 1
        while removed.get((first, second), before) >= before:
            age, other = time[first], time[second]
            if not age and not other:
                return True
            if other > age:
                second, before = self.halves[second][0], other + 1
            elif age > other:
                first, before = self.halves[first][1], age
            else:
                (second, first), before = self.halves[first], age
        return False


class State(dict):
    """A state over bytes: the next state by byte, and the last token of the prefixes that lead here.

    ``borders`` has, for each token border from which a token may still be
    under way, the token before it and the place in the token tree.
    """

    __slots__ = ("bpe", "borders", "last", "size")

    def __init__(self, bpe: AutomatonBpe, borders: tuple, last: int, size: int):
        super().__init__()
        self.bpe, self.borders, self.last, self.size = bpe, borders, last, size

    def __missing__(self, byte: int) -> State:
        self[byte] = state = self.bpe.step(self.borders, byte)
        return state


class AutomatonBpe(WordCache):
    """Encodes words by table look-ups, one for each byte."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.tokens, self.special = vocabulary.tokens, vocabulary.special
        # Odd parts of a split text are special strings.
        self.around_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        self.automaton = TokenAutomaton(vocabulary)
        self.children: dict[int, int] = {}
        self.ends: list[int] = [-1]
        for token in self.automaton.live:
            node = 0
            for byte in self.tokens[token]:
                key = node << 8 | byte
                if key not in self.children:
                    self.children[key] = len(self.ends)
                    self.ends.append(-1)
                node = self.children[key]
            self.ends[node] = token
        self.states: dict[tuple, State] = {}
        self.start = State(self, ((-1, 0),), -1, 0)

    def step(self, borders: tuple, byte: int) -> State:
        """Work out one transition: exactly one border begins a token that ends here and may stand there."""
        here, last = [], -1
        for before, node in borders:
            node = self.children.get(node << 8 | byte, -1)
            if node < 0:
                continue
            here.append((before, node))
            token = self.ends[node]
            if token >= 0 and (before < 0 or self.automaton.follows(before, token)):
                last = token
        target = (*here, (last, 0))
        if target not in self.states:
            if len(self.states) >= MOST_STATES:
                self.states = {}
                self.start.clear()
                gc.collect()
            self.states[target] = State(self, target, last, len(self.tokens[last]))
        return self.states[target]

    def encode_word(self, word: bytes) -> list[int]:
        path = list(accumulate(word, getitem, initial=self.start))
        ids, end = [], len(word)
        while end:
            state = path[end]
            ids.append(state.last)
            end -= state.size
        return ids[::-1]

    def encode_parts(self, parts: list[str]) -> list[list[int]]:
        return [self.encode_word(x.encode()) for x in parts]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts; a special string in a text is its own token."""
        if not any(string in x for string in self.special for x in texts):
            return super().encode(texts)
        parts = [self.around_special(x) for x in texts]
        each = iter(super().encode([x for row in parts for x in row[::2]]))
        return [np.concatenate([[self.special[x]] if i % 2 else next(each) for i, x in enumerate(row)]).astype(np.int32)
                for row in parts]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few rows at a time, so that long texts don't pile up."""
    for batch in batches:
        yield from (batch.slice(i, 256) for i in range(0, batch.num_rows, 256))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, n_tokens, and the ids of every whole text as little-endian 32-bit integers.

    The ids are those of merging by rank within each pre-token; special
    strings in a text become their own token.  Null and empty texts have no
    tokens.  Repeated rows and ids stay as they are, and other columns are
    left out.  Words without end are encoded in time that grows with their
    length.
    """
    spark = docs.sparkSession
    prepare_python(spark)
    # Each Python worker keeps its copy, and with it the words and states that it has met.
    shared = spark.sparkContext.broadcast(AutomatonBpe(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The collector would walk over all words and states again and again; only dropped states need it.
        gc.disable()
        try:
            for part in _texts(batches):
                rows = shared.value.encode(part.column("text").fill_null("").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(x) for x in rows], pa.int64()),
                     pa.array([x.astype("<u4").tobytes() for x in rows], pa.binary())],
                    names=["doc_id", "n_tokens", "ids"])
        finally:
            gc.enable()

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` (doc_id, n_tokens, ids) with the text that the labels of the ids' arcs spell."""
    spark = encoded.sparkSession
    prepare_python(spark)
    labels = spark.sparkContext.broadcast(vocabulary.tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = labels.value.__getitem__
        for part in _texts(batches):
            texts = [b"".join(map(label, np.frombuffer(x, "<u4").tolist())).decode("utf-8", "replace")
                     for x in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                             names=[*part.schema.names, "text"])

    return (encoded.select("doc_id", "n_tokens", "ids")
                   .mapInArrow(run, "doc_id long, n_tokens long, ids binary, text string"))
