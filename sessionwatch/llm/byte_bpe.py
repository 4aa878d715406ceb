"""Byte-level BPE through a sentencepiece model written straight from a rank file.

Every vocabulary entry becomes a piece with one character for each byte and its
negative rank as score, so that
sentencepiece merges in the order of the ranks.  The model normalises nothing.
Texts are cut into pre-tokens first, and each distinct one is encoded once.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .common import prepare_python
from .word_cache import WordCache


def rank_file(tokenizer_dir: str | None = None) -> str:
    """The multilingual rank file in the given folder, or in the one that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary in rank order, from a local file of base64 token and rank in each line."""
    with open(path) as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError(f"the ranks in {path} are not 0 to {len(tokens) - 1}")
    return [tokens[i] for i in range(len(tokens))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: a number, a 32-bit float or a string."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def _letters(raw: bytes) -> str:
    """One character for each byte; pieces can't hold a null character, so it gets U+0100."""
    return raw.decode("latin-1").replace("\0", "\u0100")


def model_bytes(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks."""
    pieces = [_field(1, _letters(t).encode()) + _field(2, -float(rank)) for rank, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    # Trainer: BPE model, unknown id after the ranks, no begin, end or padding piece.
    none = (1 << 64) - 1
    trainer = _field(3, 2) + _field(40, len(tokens)) + _field(41, none) + _field(42, none) + _field(43, none)
    # Normaliser: identity, no dummy prefix, white space kept as it is.
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normaliser)


class ByteBpe(WordCache):
    """Encodes texts, keeping the ids of the words that it has met."""

    def __init__(self, tokens: list[bytes]):
        import sentencepiece

        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(tokens))
        # A pre-token that is an entry itself is that entry, also where merging doesn't lead to it.
        entries = [_letters(t) for t in tokens]
        merged = self.model.encode(entries, num_threads=1)
        self.entries = {x: [i] for i, (x, ids) in enumerate(zip(entries, merged)) if ids != [i]}

    def encode_parts(self, parts: list[str]) -> list[list[int]]:
        letters = [_letters(x.encode()) for x in parts]
        ids = self.model.encode(letters, num_threads=1)
        return [self.entries.get(x, y) for x, y in zip(letters, ids)] if self.entries else ids


_ready: dict[int, ByteBpe] = {}


def _shared_bpe(key: int, tokens: list[bytes]) -> ByteBpe:
    """One encoder for each Python worker, so that later tasks find its words."""
    if key not in _ready:
        _ready.clear()
        _ready[key] = ByteBpe(tokens)
    return _ready[key]


def _column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])


def encode(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """doc_id and the token ids of every whole text; null and empty texts have none.

    The ids equal those of merging by rank within each pre-token.  Special
    tokens are ordinary text.
    """
    spark = docs.sparkSession
    prepare_python(spark)
    vocabulary, key = spark.sparkContext.broadcast(tokens), hash(tuple(tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _shared_bpe(key, vocabulary.value)
        for batch in batches:
            # A few rows at a time, so that long texts don't pile up.
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                rows = bpe.encode(part.column("text").fill_null("").to_pylist())
                borders = np.concatenate([[0], np.cumsum([len(x) for x in rows])]).astype(np.int32)
                values = pa.array(np.concatenate(rows) if rows else np.zeros(0, np.int32))
                yield _column(part.select(["doc_id"]), "ids", pa.ListArray.from_arrays(borders, values))

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``encoded`` (doc_id, ids) with the bytes that the ids stand for."""
    spark = encoded.sparkSession
    prepare_python(spark)
    vocabulary = spark.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = vocabulary.value.__getitem__
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                texts = [b"".join(map(token, x.values.to_numpy().tolist())) for x in part.column("ids")]
                yield _column(part, "bytes", pa.array(texts, pa.binary()))

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, bytes binary")
