"""Pipeline stages on made-up rows: shared and missing ids, repeated rows, odd columns, no rows."""

from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, _copies long, rejected string, count string"
WORDS = "the quick brown fox jumps over a lazy dog while {} rivers flow down from the mountains to the open sea".split()


def made_up_text(i):
    """Twenty-odd invented words that share no run of five with another such text."""
    return " ".join(w.format(f"w{i}") + f"{chr(97 + i)}" for w in WORDS)


def frame(spark, rows):
    return spark.createDataFrame([(i, x, "en", s, 7, "r", "c") for i, x, s in rows], SCHEMA).repartition(3)


def texts(df):
    assert df.schema.simpleString().startswith("struct<doc_id:bigint,text:string,lang:string,source:string,_copies")
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_shared_ids_lose_no_text(spark):
    one, two, three = map(made_up_text, range(3))
    docs = frame(spark, [(1, one, "a"), (5, one, "a"), (5, two, "a"), (5, two, "a"), (None, three, "b"), (7, one.replace(" ", "\n "), "b")])
    assert texts(pipeline.distinct_texts(spark, docs, "")) == {(1, one): 1, (5, two): 1, (None, three): 1}
    near = frame(spark, [(1, one, "a"), (2, one + " x", "a"), (3, one + " y", "a"), (3, two, "a"), (None, three, "b")])
    assert texts(pipeline.unlike_texts(spark, near, "")) == {(1, one): 1, (3, one + " y"): 1, (3, two): 1, (None, three): 1}


def test_language_keeps_rows_that_share_an_id_with_a_rejected_one(spark):
    docs = frame(spark, [(i, made_up_text(i % 20), "a") for i in range(40)]
                 + [(50, "12 34", "a"), (51, None, "a"), (3, "!!", "a"), (None, made_up_text(2), "a")])
    got = texts(pipeline.known_language(spark, docs, ""))
    assert {i for i, _ in got} == {*range(40), None} and sum(got.values()) == 42


def test_source_mix_repeats_whole_rows(spark):
    rows = [(i, made_up_text(i % 20), "ab"[i % 2]) for i in range(60)] + [(None, made_up_text(3), None)]
    got = texts(pipeline.weighted_sources(spark, frame(spark, rows), ""))
    assert set(got) <= {(i, x) for i, x, _ in rows} and got[None, made_up_text(3)] >= 1 and max(got.values()) <= 3
    words = len(WORDS)
    by_source = Counter()
    for (i, _), n in got.items():
        by_source["none" if i is None else "ab"[i % 2]] += n * words
    # A third of all words for a and, as the row without source fills at three times its size, the rest for b.
    assert by_source["none"] == 3 * words and by_source["b"] > 1.5 * by_source["a"]


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_empty_tables_stay_empty(spark, name, stage):
    assert stage(spark, frame(spark, []), "").count() == 0


def test_all_stages_in_turn(spark, tmp_path):
    rows = [(i, made_up_text(i % 20) + " end" * (i // 20), "ab"[i % 2]) for i in range(60)]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = pipeline.run(spark, str(tmp_path)).collect()
    known = {i: x for i, x, _ in rows}
    assert got and all(r.text == known[r.doc_id] and r.n_tokens == len(r.ids) for r in got)
    assert {r.doc_id for r in got} <= set(range(20))
