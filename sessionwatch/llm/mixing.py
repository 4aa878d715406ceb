"""Mix sources to target weights by pivotal dependent rounding, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import saved, unit_hash

CHUNK = 64
LEAST_CHANCE = 1 / 32


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Target size of every source: shares by weight, none above ``most`` times its size.

    Sources in code-point order, null last, get the weights in turn.  What a
    full source can't take is shared among the others by weight.  With the
    sources in the order in which they fill up, the size for each unit of
    weight is what a prefix of full sources leaves for the rest; it rises
    until no other source is too full, so the largest one counts.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    # One row for each source from here on.
    per = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"),
                                         F.max("size").alias("_longest"))
                .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)),
                                                    ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
                .withColumn("_cap", F.col("source_size") * most))
    fills = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").isNull(), "source")
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
             / (F.sum("_weight").over(whole) - F.coalesce(F.sum("_weight").over(before), F.lit(0))))
    per = per.withColumn("_level", level).withColumn("_level", F.max("_level").over(whole))
    return per.select("source", "source_size", "_docs", "_longest",
                      F.least("_cap", F.col("_level") * F.col("_weight")).cast("double").alias("target"))


def _meet(carry: Column, item: Column) -> Column:
    """Move mass between two fractional documents until one is whole: (settled, carried).

    ``p`` is a document's chance of one more copy.  Moving t words changes one
    chance by t / size and the other by -t / size, so the expected words stay.
    The direction is drawn so that each chance keeps its expectation.
    """
    a, b = carry["size"], item["size"]
    up = F.least((1 - carry["p"]) * a, item["p"] * b)
    down = F.least(carry["p"] * a, (1 - item["p"]) * b)
    moved = F.when(item["u"] * (up + down) < down, up).otherwise(-down)
    p, q = carry["p"] + moved / a, item["p"] - moved / b
    near = lambda x: F.least(F.abs(x), F.abs(1 - x))
    with_p = lambda row, chance: row.withField("p", F.least(F.greatest(chance, F.lit(0.0)), F.lit(1.0)))
    first_done = near(p) <= near(q)
    settled = F.when(first_done, with_p(carry, F.round(p))).otherwise(with_p(item, F.round(q)))
    carried = F.when(first_done, with_p(item, q)).otherwise(with_p(carry, p))
    return F.struct(settled.alias("settled"), carried.alias("carried"))


def _round_chunk(items: Column) -> Column:
    """Settle all documents of a chunk but one, which comes last."""
    def step(rows: Column, item: Column) -> Column:
        met = F.transform(F.slice(rows, -1, 1), lambda carry: _meet(carry, item))
        both = F.flatten(F.transform(met, lambda m: F.array(m["settled"], m["carried"])))
        return F.concat(F.slice(rows, 1, F.size(rows) - 1), both)

    return F.aggregate(F.slice(items, 2, F.size(items)), F.slice(items, 1, 1), step)


def _balanced(rows: DataFrame, seed: int) -> DataFrame:
    """Reverse the choice of some documents so that each source's words meet its target.

    Only a random part of each source takes part.  In random order, documents
    that bring the words closer are reversed as long as they fit the error.
    One more, whose size is nearest to what is left of it, follows if it helps.
    """
    taken = F.sum((F.col("_base") + F.col("p")) * F.col("size"))
    errors = rows.groupBy("source").agg((taken - F.max("target")).alias("_error")).withColumnRenamed("source", "_s")
    draw = unit_hash("doc_id", F.lit(seed - 1))
    held = F.coalesce((F.col("size") > 0) & (draw * F.col("source_size") < F.col("_spare")), F.lit(False))
    near = (rows.where(held).withColumn("_draw", draw)
                .join(errors, F.col("source").eqNullSafe(F.col("_s"))).drop("_s"))
    source = Window.partitionBy("source")
    ordered = source.orderBy("_draw", "doc_id", "size", "p")
    gap = F.abs("_error")
    helps = F.col("p") == F.when(F.col("_error") > 0, 1.0).otherwise(0.0)
    fits = helps & (F.col("size") <= gap)
    near = near.withColumn("_place", F.row_number().over(ordered)).withColumn(
        "_sum", F.sum(F.when(fits, F.col("size")).otherwise(0)).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    near = near.withColumn("_turn", fits & (F.col("_sum") <= gap))
    near = near.withColumn("_left", gap - F.coalesce(F.max(F.when(F.col("_turn"), F.col("_sum"))).over(source), F.lit(0)))
    miss = F.abs(F.col("size") - F.col("_left"))
    last = F.when(helps & ~F.col("_turn") & (miss < F.col("_left")), F.struct(miss.alias("miss"), "_place"))
    near = near.withColumn("_last", F.min(last).over(source))
    turned = F.col("_turn") | F.coalesce(F.col("_last._place") == F.col("_place"), F.lit(False))
    near = near.withColumn("p", F.when(turned, 1 - F.col("p")).otherwise(F.col("p")))
    return rows.where(~held).unionByName(near.select(*rows.columns))


def mixed_copies(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 11) -> DataFrame:
    """How many copies of each document the mix takes.

    A source with target t and size s takes every document t / s times on
    average: floor(t / s) copies for all, and one more for some.  Those are
    chosen by pivotal rounding in chunks of about 64; the one open document
    of each chunk goes on to the next level, until one chunk is left for each
    source, which is settled in full.  A random part of the source, with several
    times the words of its longest document, then balances what rounding the
    last document leaves.  The words
    taken thus differ from the target by half of the longest document at most,
    and by far less where short ones can make up for it.  Draws are hashes, so
    reruns agree.

    Returns doc_id, source, size (words), source_size, target, copies and
    taken (copies * size).  Null or blank texts have size 0 and take nothing;
    they get floor(t / s) copies.  An empty table gives no rows.
    """
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = saved(source_targets(sizes, weights, float(most)), "mix-targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = (sizes.withColumnRenamed("source", "_s")
                 .join(targets, F.col("_s").eqNullSafe(F.col("source"))).drop("_s")
                 .withColumn("_base", F.floor(ratio + 1e-9))
                 .withColumn("p", F.greatest(ratio - F.col("_base"), F.lit(0.0))))
    # Enough words to make up for the longest document, whether by taking or by leaving out others.
    rows = rows.withColumn("_spare", F.when(F.col("p") >= 1e-9, 2 * F.col("_longest") / F.greatest(
        F.least(F.col("p"), 1 - F.col("p")), F.lit(LEAST_CHANCE))))
    per_source = ["source", "source_size", "target", "_base", "_spare"]
    columns = [*per_source, "doc_id", "size", "p"]
    blank = (F.col("size") == 0) | (F.col("p") < 1e-9)
    done = [rows.where(blank).select(*columns[:-1], F.lit(0.0).alias("p"))]
    chunks = F.ceil(F.col("_docs") / CHUNK)
    left = rows.where(~blank).withColumn("_chunks", chunks).select(
        *columns, "_chunks", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("_chunks")).alias("_chunk"))
    most_chunks = targets.agg(F.max(chunks)).first()[0] or 0
    closing = left.where("_chunks = 1")
    level = 0

    def settled(chunked: DataFrame) -> DataFrame:
        item = F.struct(unit_hash("doc_id", "size", F.lit(seed + 1 + level)).alias("u"), "doc_id", "size", "p")
        return saved(chunked.groupBy(*per_source, "_chunks", "_chunk")
                            .agg(_round_chunk(F.array_sort(F.collect_list(item))).alias("_rows")), "mix-level")

    def whole(chunk: DataFrame) -> DataFrame:
        return chunk.select(*per_source, F.inline("_rows")).select(*columns[:-1], F.round("p").alias("p"))

    while most_chunks > 1:
        chunk = settled(left.where("_chunks > 1"))
        done.append(whole(chunk.withColumn("_rows", F.slice("_rows", 1, F.size("_rows") - 1))))
        fewer = F.ceil(F.col("_chunks") / CHUNK)
        left = (chunk.select(*per_source, fewer.alias("_chunks"), F.pmod("_chunk", fewer).alias("_chunk"),
                             F.element_at("_rows", -1).alias("_r"))
                     .select(*per_source, "_r.doc_id", "_r.size", "_r.p", "_chunks", "_chunk"))
        closing = closing.unionByName(left.where("_chunks = 1"))
        most_chunks = -(-most_chunks // CHUNK)
        level += 1
    done.append(whole(settled(closing)))
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    out = _balanced(out, seed)
    copies = (F.col("_base") + F.col("p")).cast("long")
    return out.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                      (copies * F.col("size")).alias("taken"))
