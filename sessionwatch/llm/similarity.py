"""Documents that share most of their word n-grams, by MinHash banding and full verification."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_hash import is_space, mix, powers, prefix_sums, spans, text_runs
from .common import prepare_python, rows_near, saved
from .components import components

BLOCK = 256
LANE_VALUES = 500_000


def choose_bands(threshold: float, recall: float, most_hashes: int = 100) -> tuple[int, int]:
    """(bands, rows): the most rows for which the bands still reach ``recall`` at the threshold.

    A pair of similarity s shares a band with chance 1 - (1 - s^rows)^bands.
    More rows make fewer unlike pairs share one.
    """
    best = (math.ceil(math.log(1 - recall) / math.log(1 - threshold)), 1)
    for rows in range(2, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))
        if bands * rows <= most_hashes:
            best = (bands, rows)
    return best


def word_shingles(data: np.ndarray, borders: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, their borders by text, and a hash of all its words.

    Words are separated by white space.  A text of fewer words has one
    shingle of them all; a text without words has none.
    """
    texts = len(borders) - 1
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(texts + 1, np.int64), np.zeros(texts, np.uint64)
    ink = ~is_space(data)
    first = np.zeros(len(data) + 1, bool)
    first[borders] = True
    starts = np.flatnonzero(ink & (first[:-1] | np.append(True, ~ink[:-1])))
    ends = np.flatnonzero(ink & (first[1:] | np.append(~ink[1:], True))) + 1
    words = spans(prefix_sums(data), starts, ends)
    cuts = np.searchsorted(starts, borders)
    counts = np.diff(cuts)
    at, stop = np.arange(len(words)), np.repeat(cuts[1:], counts)
    begin = np.repeat(cuts[:-1], counts)
    out = np.zeros(len(words), np.uint64)
    padded = np.append(words, np.zeros(width, np.uint64))
    for i, factor in enumerate(powers(width + 1)[0][1:]):
        out += np.where(at + i < stop, padded[i:i + len(words)], np.uint64(0)) * factor
    full = (at + width <= stop) | (at == begin)
    whole = np.zeros(texts, np.uint64)
    some = counts > 0
    if some.any():
        placed = mix(words + powers(int(counts.max()) + 1)[0][at - begin + 1])
        whole[some] = mix(np.add.reduceat(placed, cuts[:-1][some]))
    return mix(out[full]), np.concatenate([[0], np.cumsum(full)])[cuts], whole


def _signatures(width: int, bands: int, rows: int):
    """doc_id, content (a hash of all words), shingles (their number) and one hash for each band."""
    factors = np.random.default_rng(5).integers(0, 1 << 63, size=bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for row, end, data, borders in text_runs(batch):
                shingles, cuts, whole = word_shingles(data, borders, width)
                some = np.diff(cuts) > 0
                least = np.empty((bands * rows, int(some.sum())), np.uint64)
                for k, factor in enumerate(factors) if some.any() else ():
                    np.minimum.reduceat(shingles * factor, cuts[:-1][some], out=least[k])
                keys = np.zeros((len(some), bands), np.uint64)
                for band in range(bands):
                    key = np.full(least.shape[1], band, np.uint64)
                    for value in least[band * rows:(band + 1) * rows]:
                        key = mix(key * factors[0] + value)
                    keys[some, band] = key
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32),
                                                 pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, end - row), pa.array(whole.view(np.int64)), pa.array(np.diff(cuts)), lists],
                    names=["doc_id", "content", "shingles", "bands"])

    return run


def pack_hashes(hashes: np.ndarray) -> bytes:
    """The lower 48 bits of each hash."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpack_hashes(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def _shingle_sets(width: int):
    """doc_id, content and the sorted set of shingle hashes, of which six bytes each are kept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, borders in text_runs(batch):
                shingles, cuts, whole = word_shingles(data, borders, width)
                sets = [pack_hashes(np.unique(shingles[a:b])) for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), pa.array(whole.view(np.int64)),
                     pa.array(sets, pa.binary())],
                    names=["doc_id", "content", "set"])

    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    values = np.concatenate(sets)
    if not len(values):
        return np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.concatenate([[0], np.cumsum(values[1:] != values[:-1])])
    counts = np.bincount(column)
    # A value of one set alone adds nothing to a pair.
    common = counts[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    step = max(1, 4_000_000 // len(sets))
    for low in range(0, int(column.max()) + 1 if len(column) else 0, step):
        part = slice(*np.searchsorted(column, [low, low + step]))
        held = np.zeros((len(sets), step), np.float32)
        held[owner[part], column[part] - low] = 1
        shared += held @ held.T
    return shared


def _verify(threshold: float):
    """For each block of a bucket: links of every text, and the smallest text it is connected to."""
    def block(bucket: int, same_part: bool, rows: dict[str, list]) -> tuple[np.ndarray, ...]:
        nodes, first = np.unique(rows["content"], return_index=True)
        sets = [rows["set"][i] for i in first]
        size = np.array([len(x) for x in sets], np.float64)
        # In doubles: the rounding of single floats is larger than the slack.
        shared = shared_counts(sets).astype(np.float64)
        linked = shared * (1 + threshold) >= threshold * (size[:, None] + size) - 1e-6
        part = rows["part"][first]
        linked &= ~np.eye(len(nodes), dtype=bool) if same_part else part[:, None] != part
        root = np.arange(len(nodes))
        while True:
            low = np.minimum(root, np.where(linked, root, len(nodes)).min(axis=1))
            if (low == root).all():
                break
            root = low
        # Two texts can meet in several buckets; the smallest of these counts the link.
        earlier = shared_counts([rows["buckets"][i][rows["buckets"][i] < bucket] for i in first])
        counted = linked & (earlier == 0)
        return nodes, nodes[root], counted @ rows["copies"][first]

    def run(table: pa.Table) -> pa.Table:
        names = ["bucket", "low", "high", "part", "content", "copies"]
        plain = {n: table.column(n).to_numpy() for n in names}
        lists = {"set": [unpack_hashes(x) for x in table.column("set").to_pylist()],
                 "buckets": [x.values.to_numpy() for x in table.column("buckets")]}
        order = np.lexsort([plain["high"], plain["low"], plain["bucket"]])
        key = np.stack([plain[n][order] for n in names[:3]])
        cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
        found = []
        for at in np.split(order, cuts):
            rows = {n: x[at] for n, x in plain.items()} | {n: [x[i] for i in at] for n, x in lists.items()}
            found.append(block(int(rows["bucket"][0]), rows["low"][0] == rows["high"][0], rows))
        nodes, roots, links = (np.concatenate(x) for x in zip(*found))
        return pa.table({"a": nodes, "b": roots, "links": links.astype(np.int64)})

    return run


def similar_groups(docs: DataFrame, threshold: float = 0.8, width: int = 5, recall: float = 0.999) -> DataFrame:
    """One row for each document with its class of similar documents and its number of links.

    Two documents are linked when the Jaccard similarity of their sets of
    ``width``-word shingles is at least ``threshold``; a class is what links
    connect, named by its smallest doc_id.  Documents with the same words are
    handled as one text with a number of copies, so copies are never paired
    with each other.  Candidates share a MinHash band; all pairs of different
    texts in a band are verified on their full shingle sets, in blocks of
    bounded size, however large the band's bucket is.

    Returns doc_id, class_id, links, and shingles (the number of n-grams).
    Null and blank texts are like nothing: a class of their own, no links.
    Repeated rows count as copies.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    prepare_python(spark)
    bands, rows = choose_bands(threshold, recall)
    texts = docs.select("doc_id", "text")
    signed = saved(texts.mapInArrow(_signatures(width, bands, rows),
                                    "doc_id long, content long, shingles long, bands array<long>"), "signatures")
    worded = signed.where("shingles > 0")
    nodes = saved(worded.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"),
                                                F.max("shingles").alias("shingles"), F.first("bands").alias("bands")),
                  "texts")
    placed = nodes.select("content", F.explode("bands").alias("bucket"))
    # Buckets with the same members are verified once.
    members = [F.bit_xor(F.xxhash64("content", F.lit(i))).alias(f"_m{i}") for i in (0, 1)]
    buckets = (placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), *members).where("size > 1")
                     .groupBy("size", "_m0", "_m1").agg(F.min("bucket").alias("bucket")).select("bucket", "size"))
    placed = saved(placed.join(buckets, "bucket"), "bucket-members")
    # A bucket of many texts is cut in parts, and each two parts meet in a block.
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    part = F.pmod(F.xxhash64("content"), parts).cast("int")
    places = F.collect_list(F.struct("bucket", parts.alias("parts"), part.alias("part")))
    wanted = saved(placed.groupBy("content").agg(places.alias("places")).join(nodes.drop("bands"), "content"), "candidates")
    sets = (rows_near(texts, wanted).mapInArrow(_shingle_sets(width), "doc_id long, content long, set binary")
            .join(wanted, ["doc_id", "content"]))
    load = placed.join(nodes.select("content", "shingles"), "content").agg(F.sum(F.col("shingles") * parts)).first()[0]
    lanes = (load or 0) // LANE_VALUES + 1
    blocks = (sets.select("set", "content", "copies", F.col("places.bucket").alias("buckets"), F.inline("places"))
                  .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                  .select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                          "part", "content", "copies", "set", "buckets")
                  .withColumn("lane", F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(lanes))))
    found = saved(blocks.groupBy("lane").applyInArrow(_verify(threshold), "a long, b long, links long"), "verified")
    joined = components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("content")).agg(F.sum("links").alias("_links"))
    known = nodes.join(joined.withColumnRenamed("node", "content"), "content").join(links, "content")
    names = known.groupBy("root").agg(F.min("doc_id").alias("_class"))
    known = known.join(names, "root").select("content", "_class", "_links")
    per_text = (nodes.select("content", F.col("doc_id").alias("_first"), "copies").join(known, "content", "left")
                     .select("content", F.coalesce("_class", "_first").alias("class_id"),
                             (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (signed.withColumn("content", F.when(F.col("shingles") > 0, F.col("content")))
                  .join(per_text, "content", "left")
                  .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                          F.coalesce("links", F.lit(0)).alias("links"), "shingles"))
