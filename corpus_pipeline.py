"""From raw documents to training tokens, one stage after the other.

Each stage takes the session, the documents that the stage before kept, and
the folder with the tables.  All but the last return documents again, with all
of their columns.  Stages never lose a text because another row has its doc_id
or because it has none; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionwatch.llm import byte_bpe, exact_dedup, language, mixing, similarity
from sessionwatch.llm.common import documents, rows_without, saved

LEAST_LANGUAGE_SCORE = 0.4


def without_rejected(docs: DataFrame, judged: DataFrame, rejected: Column) -> DataFrame:
    """Drop the ids of which every row in ``judged`` is rejected; rows with a null id stay."""
    ids = judged.groupBy("doc_id").agg(F.min(rejected).alias("rejected")).where("rejected")
    return rows_without(docs, ids)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that look like none of the known languages."""
    found = language.identify(docs, language.train(docs))
    return without_rejected(docs, found, (F.col("lang_pred") == "und") | (F.col("score") < LEAST_LANGUAGE_SCORE))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the smallest id."""
    return exact_dedup.without_copies(docs)


def unlike_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class that shares most runs of five words."""
    return without_rejected(docs, similarity.similar_groups(docs), F.col("doc_id") != F.col("class_id"))


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights.

    Rows that share an id, or have none, get the largest number of copies of any of them.
    """
    copies = mixing.mixed_copies(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    taken = rows.join(copies, F.col("row.doc_id").eqNullSafe(copies["doc_id"]))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, ids, n_tokens, and text as the ids decode to it."""
    ranks = byte_bpe.read_ranks(byte_bpe.rank_file(tokenizer_dir))
    coded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return coded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.col("bytes").cast("string").alias("text"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", unlike_texts),
    ("source mix", weighted_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written as Parquet and read again by the next."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, data_dir)
