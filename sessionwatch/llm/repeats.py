"""Passages that occur more than once in a corpus, found by external suffix sorting.

Two equal passages of ``length`` bytes have the same smallest hash over their
short grams, at the same place.  Each text is cut where that place changes, and
only pieces whose hash occurs again are shuffled, so that equal passages meet
in one shard.  Each shard sorts the suffixes of its pieces by induction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_hash import prefix_sums, spans, text_runs
from .common import prepare_python, rows_near, saved
from .induced_sort import repeated_starts

SHARD_BYTES = 3 << 19
PIECE = "doc_id long, start long, starts long, gram long, content long, before long, after long"


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values, in two passes over blocks."""
    count = len(values) - width + 1
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _pieces(length: int, gram: int):
    """Cut every text where the place of the smallest gram hash of the next ``length`` bytes changes.

    ``before`` and ``after`` hash the gram with the bytes on one side of it,
    half as many as a passage has besides the gram.
    """
    side = (length - gram) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, _, data, borders in text_runs(batch):
                long = np.flatnonzero(np.diff(borders) >= length)
                if not len(long):
                    continue
                sums = prefix_sums(data)
                at = np.arange(len(data) - gram + 1)
                grams = spans(sums, at, at + gram)
                # The upper half of a hash, then the place: of equal ones the first counts.
                order = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
                place = (_sliding_least(order, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
                # Starts from which ``length`` bytes fit in the text.
                fits = np.zeros(len(place) + 1, np.int8)
                fits[borders[long]] += 1
                fits[borders[long + 1] - length + 1] -= 1
                fits = np.cumsum(fits).astype(bool)[:-1]
                change = np.append(True, (place[1:] != place[:-1]) | ~fits[:-1])
                first = np.flatnonzero(fits & change)
                last = np.flatnonzero(fits & np.append(change[1:] | ~fits[1:], True)) + 1
                text = np.searchsorted(borders, first, "right") - 1
                begin, end, middle = borders[text], borders[text + 1], place[first]
                key = grams[middle]
                around = (spans(sums, np.maximum(begin, middle - side), middle) ^ key,
                          spans(sums, middle + gram, np.minimum(end, middle + gram + side)) ^ ~key)
                columns = [key, spans(sums, first, last + length - 1), *around]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row + text]).cast(pa.int64()), pa.array(first - begin), pa.array(last - first),
                     *(pa.array(x.view(np.int64)) for x in columns)],
                    names=["doc_id", "start", "starts", "gram", "content", "before", "after"])

    return run


def _piece_texts(length: int):
    """The bytes of the wanted pieces of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"gram": [], "content": [], "starts": [], "bytes": []}
            for text, wanted in zip(batch.column("text"), batch.column("wanted")):
                raw = text.as_py().encode()
                for x in wanted.as_py():
                    out["bytes"].append(raw[x["start"]:x["start"] + x["starts"] + length - 1])
                    for name in ("gram", "content", "starts"):
                        out[name].append(x[name])
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [("gram", pa.int64()), ("content", pa.int64()), ("starts", pa.int64()), ("bytes", pa.binary())]))

    return run


def _sort_shard(length: int, memory: int):
    """Runs of repeated starts in each piece of a shard, by sorting the shard's suffixes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, keys = [], []
        for batch in batches:
            # A mark ends each piece: UTF-8 has no bytes above 0xF4, so letters move up by two.
            texts += [np.append(np.frombuffer(x.as_buffer(), np.uint8) + np.uint8(2), np.uint8(1))
                      for x in batch.column("bytes")]
            keys.append([batch.column(n).to_numpy() for n in ("gram", "content", "starts")])
        if not texts:
            return
        gram, content, starts = (np.concatenate(x) for x in zip(*keys))
        begins = np.cumsum([0] + [len(x) for x in texts[:-1]])
        texts.append(np.zeros(1, np.uint8))
        found = repeated_starts(np.concatenate(texts), length, memory)
        out: dict[str, list] = {"gram": [], "content": [], "runs": []}
        for i, (begin, count) in enumerate(zip(begins, starts)):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], found[begin:begin + count].astype(np.int8), [0]])))
            if len(edges):
                out["gram"].append(gram[i])
                out["content"].append(content[i])
                out["runs"].append([{"low": int(a), "high": int(b)} for a, b in edges.reshape(-1, 2)])
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
            [("gram", pa.int64()), ("content", pa.int64()),
             ("runs", pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())])))]))

    return run


def repeated_spans(docs: DataFrame, length: int = 400, gram: int = 64, memory: int = 32 << 20) -> DataFrame:
    """Bytes of each text that a passage of ``length`` bytes covers which also starts elsewhere.

    Returns doc_id and spans (start and end in UTF-8 bytes, in order, apart
    from each other) of the documents that have any.  Passages don't cross
    documents, may overlap, and may repeat within one document.  Null and
    short texts have none; a repeated row repeats its text.  ``memory``
    bounds the queues of a shard's sort; more goes to disk.
    """
    spark = docs.sparkSession
    prepare_python(spark)
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    pieces = saved(texts.mapInArrow(_pieces(length, gram), PIECE), "pieces")
    # Equal pieces first become one row with a count, within each partition already.
    kinds = pieces.groupBy("gram", "content").agg(F.count(F.lit(1)).alias("copies"),
                                                  F.min(F.struct("doc_id", "start", "starts", "before", "after")).alias("at"))
    kinds = saved(kinds, "piece-kinds")
    shared = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    # Different pieces can only share a passage if they agree on one side of the gram.
    mixed = saved(kinds.join(shared, "gram").select("gram", "content", "at.*"), "mixed-pieces")
    sides = mixed.select("gram", "content", F.explode(F.array("before", "after")).alias("side"))
    common = sides.groupBy("side").agg(F.count(F.lit(1)).alias("pieces")).where("pieces > 1").select("side")
    sorted_ = mixed.join(sides.join(common, "side").select("gram", "content").distinct(), ["gram", "content"])
    sorted_ = saved(sorted_.drop("before", "after"), "to-sort")
    wanted = sorted_.groupBy("doc_id").agg(F.collect_list(F.struct("start", "starts", "gram", "content")).alias("wanted"))
    count = sorted_.agg(F.sum(F.col("starts") + length)).first()[0] or 0
    found = (rows_near(texts, sorted_).dropDuplicates(["doc_id"]).join(wanted, "doc_id").select("text", "wanted")
             .mapInArrow(_piece_texts(length), "gram long, content long, starts long, bytes binary")
             .repartition(int(count // SHARD_BYTES) + 1, "gram")
             .mapInArrow(_sort_shard(length, memory), "gram long, content long, runs array<struct<low: long, high: long>>"))
    # A piece with copies is repeated as a whole, whatever its shard says.
    whole = kinds.where("copies > 1").select(
        "gram", "content", F.array(F.struct(F.lit(0).cast("long").alias("low"), F.col("at.starts").alias("high"))).alias("runs"))
    runs = whole.unionByName(found.join(whole.select("gram", "content"), ["gram", "content"], "left_anti"))
    covered = (pieces.join(runs, ["gram", "content"]).select("doc_id", "start", F.inline("runs"))
                     .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct(
                         (F.col("start") + F.col("low")).alias("start"),
                         (F.col("start") + F.col("high") + length - 1).alias("end")))).alias("_runs")))
    return covered.select("doc_id", _merged(F.col("_runs")).alias("spans"))


def _merged(runs):
    """Sorted spans with those that touch or overlap made one."""
    def step(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(span["start"] <= last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))
                      ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.slice(runs, 2, F.size(runs)), F.slice(runs, 1, 1), step)


def without_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """doc_id, spans and kept (the bytes outside the spans, joined) of the documents in ``found``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, cut in zip(batch.column("text"), batch.column("spans")):
                raw, at, parts = text.as_py().encode(), 0, []
                for x in cut.as_py():
                    parts.append(raw[at:x["start"]])
                    at = x["end"]
                kept.append(b"".join([*parts, raw[at:]]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("spans"), pa.array(kept, pa.binary())],
                                             names=["doc_id", "spans", "kept"])

    rows = rows_near(docs.select("doc_id", "text").where("text is not null"), found)
    return (rows.dropDuplicates(["doc_id"]).join(found, "doc_id").select("doc_id", "text", "spans")
                .mapInArrow(run, "doc_id long, spans array<struct<start: long, end: long>>, kept binary"))
