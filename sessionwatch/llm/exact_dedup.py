"""Exact duplicate documents by an exchange of compressed fingerprints.

Partitions send sorted, Golomb-coded hashes to their owners and get back one
bit for each, set where another document has the same hash.  Only documents
with a set bit (the suspects) have their texts shuffled and compared in full.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import prepare_python, rows_near, rows_without, saved

MESSAGE = "message long, owner long, count long, low_bits int, unary binary, low binary, first binary, ids array<long>"


def one_space(text: Column) -> Column:
    """The text with every run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def golomb_encode(values: np.ndarray, low_bits: int) -> tuple[bytes, bytes]:
    """Golomb code (power-of-two divisor) of sorted values: quotients in unary, then remainders."""
    gaps = np.diff(values, prepend=np.uint64(0))
    ends = np.cumsum(gaps >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(gaps))
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.uint8)
    unary[ends] = 1
    shifts = np.arange(low_bits, dtype=np.uint64)
    low = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    return np.packbits(unary).tobytes(), np.packbits(low.ravel()).tobytes()


def golomb_decode(unary: bytes, low: bytes, count: int, low_bits: int) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:count]
    high = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1)
    bits = np.unpackbits(np.frombuffer(low, np.uint8))[:count * low_bits].reshape(count, low_bits)
    rest = (bits.astype(np.uint64) << np.arange(low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum((high << np.uint64(low_bits)) + rest, dtype=np.uint64)


def _messages(bits: int, owners: int, most: int):
    """Sender side: one message for each owner from every ``most`` documents at most.

    A message holds each hash once, however many documents have it; ``first``
    marks the ids where the next hash begins.
    """
    span = -(-(1 << bits) // owners)

    def pack(ids: np.ndarray, prints: np.ndarray, number: int):
        order = np.argsort(prints, kind="stable")
        ids, prints = ids[order], prints[order]
        first = np.append(True, prints[1:] != prints[:-1])
        cuts = np.searchsorted(prints, np.arange(owners + 1, dtype=np.uint64) * np.uint64(span))
        rows = []
        for owner in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[owner], cuts[owner + 1])
            sent = prints[part][first[part]]
            n = len(sent)
            low_bits = max(0, int(math.log2(max(1, span // n))))
            unary, low = golomb_encode(sent - np.uint64(int(owner) * span), low_bits)
            rows.append({"message": number + len(rows), "owner": int(owner), "count": int(n), "low_bits": low_bits,
                         "unary": unary, "low": low, "first": np.packbits(first[part]).tobytes(),
                         "ids": ids[part]})
        return rows

    def run(batches):
        number, held, size = TaskContext.get().partitionId() << 36, [], 0

        def flush():
            ids, prints = (np.concatenate(x) for x in zip(*held))
            return pack(ids, prints, number)

        def out(rows):
            return pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("message", pa.int64()), ("owner", pa.int64()), ("count", pa.int64()), ("low_bits", pa.int32()),
                ("unary", pa.binary()), ("low", pa.binary()), ("first", pa.binary()), ("ids", pa.list_(pa.int64()))]))

        for batch in batches:
            prints = batch.column("print").to_numpy(zero_copy_only=False).view(np.uint64) >> np.uint64(64 - bits)
            held.append((batch.column("row").to_numpy(zero_copy_only=False), prints))
            size += len(prints)
            if size >= most:
                rows = flush()
                yield out(rows)
                number, held, size = number + len(rows), [], 0
        if size:
            yield out(flush())

    return run


def _repeats(group: pd.DataFrame) -> pd.DataFrame:
    """Owner side: decode every message and mark the hashes that occur in more than one."""
    parts = [golomb_decode(*x) for x in zip(group["unary"], group["low"], group["count"], group["low_bits"])]
    values = np.concatenate(parts)
    order = np.argsort(values, kind="stable")
    same = np.diff(values[order]) == 0
    marked = np.zeros(len(values), np.uint8)
    marked[order] = np.append(same, False) | np.insert(same, 0, False)
    bits = [np.packbits(x).tobytes() for x in np.split(marked, np.cumsum(group["count"].to_numpy())[:-1])]
    return pd.DataFrame({"message": group["message"], "marks": bits})


def _suspects(batches):
    """Ids whose hash occurs again, in the same message or in another."""
    bits = lambda x, count: np.unpackbits(np.frombuffer(x.as_py(), np.uint8))[:count] == 1
    for batch in batches:
        found = []
        for x, first, marks in zip(*(batch.column(n) for n in ("ids", "first", "marks"))):
            ids = x.values.to_numpy(zero_copy_only=False)
            at = np.cumsum(bits(first, len(ids))) - 1
            again = np.bincount(at) > 1
            found.append(ids[(again | bits(marks, len(again)))[at]])
        yield pa.RecordBatch.from_pydict({"row": pa.array(np.concatenate(found) if found else [], pa.int64())})


def duplicate_groups(docs: DataFrame, owner_load: int = 1 << 22, spare_bits: int = 8) -> DataFrame:
    """One row for each document with the document that stays for its text.

    Texts are equal when identical after every run of white space becomes one
    space; null counts as empty.  Of equal texts the smallest ``doc_id``
    stays.  Returns doc_id, keep_id, group_size, kept and text_sha256.  Rows
    that repeat a doc_id with the same text each count in group_size and
    share its ``kept``.  An empty table gives an empty result.

    ``owner_load`` bounds the fingerprints that one task compares.
    ``spare_bits`` sets how often different texts share a fingerprint (about
    2^-spare_bits); such texts are told apart by the full comparison.
    """
    spark = docs.sparkSession
    prepare_python(spark)
    texts = docs.select("doc_id", one_space(F.col("text")).alias("_text"))
    digest = F.sha2(F.col("_text"), 256)
    hashed = saved(texts.select("doc_id", digest.alias("text_sha256")), "text-digests")
    count = max(1, hashed.count())
    bits = min(63, count.bit_length() + spare_bits)
    owners = -(-count // owner_load)
    prints = hashed.select(F.col("doc_id").alias("row"), F.xxhash64("text_sha256").alias("print"))
    sent = saved(prints.where("row is not null").mapInArrow(_messages(bits, owners, owner_load), MESSAGE),
                 "fingerprint-messages")
    marks = (sent.select("message", "owner", "count", "low_bits", "unary", "low")
                 .groupBy("owner").applyInPandas(_repeats, "message long, marks binary"))
    suspects = (sent.select("message", "ids", "first").join(marks, "message").select("ids", "first", "marks")
                    .mapInArrow(_suspects, "row long").withColumnRenamed("row", "doc_id"))
    # Copies of one text meet in the map-side aggregation, so a huge group
    # costs one row for each partition.
    groups = (rows_near(texts, suspects).groupBy("_text")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1")
              .select(digest.alias("text_sha256"), "keep_id", "group_size"))
    out = hashed.join(groups, "text_sha256", "left")
    keep = F.coalesce("keep_id", "doc_id")
    return out.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                      F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, as they are, with one row for each text.

    Where rows with different texts share a doc_id, each is judged by its own
    text.  Rows with a null doc_id all stay, as nothing names them.
    """
    groups = saved(duplicate_groups(docs).where("doc_id is not null"), "duplicates")
    shared = saved(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "shared-ids")
    kept = rows_without(docs, groups.where("not kept"))
    if shared.isEmpty():
        return kept
    row = F.struct(*(docs[c] for c in docs.columns)).alias("row")
    again = rows_near(docs, shared).select("doc_id", F.sha2(one_space(F.col("text")), 256).alias("text_sha256"), row)
    stay = groups.where("kept").join(shared, "doc_id", "left_semi").select("doc_id", "text_sha256").distinct()
    again = again.join(stay, ["doc_id", "text_sha256"]).dropDuplicates(["doc_id", "text_sha256"]).select("row.*")
    return rows_without(kept, shared).unionByName(again)
