import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionwatch.llm import byte_bpe, language, neighbours, quality, word_cache
from sessionwatch.llm.common import documents


def test_token_ids_equal_those_of_merging_by_rank(docs, corpus, nothing):
    import tiktoken
    tokens = byte_bpe.read_ranks(byte_bpe.rank_file())
    plain = tiktoken.Encoding("plain", pat_str=word_cache.PRE_TOKEN, special_tokens={},
                              mergeable_ranks={t: i for i, t in enumerate(tokens)})
    odd = ["\0a\0", "<unk> <|endoftext|>", "a  b   c \n\n d\n \n", " ", "x 　y", "'s'S don't", "▁"]
    rows = [(i, t) for i, t in enumerate(odd + [r[1] for r in corpus])]
    frame = docs.sparkSession.createDataFrame(rows, "doc_id long, text string")
    got = byte_bpe.decode(byte_bpe.encode(frame, tokens), tokens).collect()
    assert len(got) == len(rows)
    for r in got:
        text = rows[r.doc_id][1] or ""
        assert r.ids == plain.encode_ordinary(text) and bytes(r.bytes) == text.encode()
    assert byte_bpe.encode(nothing, tokens).count() == 0


def test_recurrent_gradients_equal_differences():
    rng = np.random.default_rng(0)
    first = language.fit([b"abc", b"xyz"], ["a", "b"], size=3, length=4, steps=1, batch=2)
    data, labels = rng.integers(97, 100, (2, 5)).astype(np.uint8), np.array([0, 1])
    weights = [w.astype(np.float64) for w in (first.inputs, first.recurrent, first.output, first.bias)]

    def loss():
        """Mean cross-entropy over all bytes, step by step."""
        states = np.zeros((5, 2, 6))
        for side, order in enumerate((range(5), range(4, -1, -1))):
            h = np.zeros((2, 3))
            for t in order:
                h = language.gru_step(weights[0][side][data[:, t]], h, weights[1][side])[0]
                states[t, :, 3 * side:3 * side + 3] = h
        chances = language._softmax(states @ weights[2] + weights[3])
        return -np.log(chances[:, np.arange(2), labels]).mean()

    language_model = language.LanguageModel(first.languages, *weights)
    for w, gradient in zip(weights, language._gradients(language_model, data, labels)):
        for at in [tuple(rng.integers(n) for n in w.shape) for _ in range(5)] + [(0, 97, 1)] * (w.shape[1:2] == (256,)):
            held, w[at] = w[at], w[at] + 1e-5
            above = loss()
            w[at] = held - 1e-5
            below, w[at] = loss(), held
            assert gradient[at] == pytest.approx((above - below) / 2e-5, abs=2e-4)


def test_languages_of_held_out_documents(spark, small_dir, nothing):
    docs = documents(spark, small_dir)
    model = language.train(docs.where("doc_id % 4 != 2"))
    tests = docs.where("doc_id % 4 = 2").select("doc_id", "text", "lang")
    got = language.identify(tests, model).join(tests, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) >= 0.95 and all(0 <= r.score <= 1 for r in got)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34!"), (4, "the " * 20000)], "doc_id long, text string")
    names = {r.doc_id: r.lang_pred for r in language.identify(odd, model).collect()}
    assert [names[i] for i in (1, 2, 3)] == ["und"] * 3 and names[4] == "en"
    assert language.train(nothing) is None and language.identify(nothing, model).count() == 0


def test_one_text_does_not_fill_the_language_sample(spark, monkeypatch):
    # Made-up rows: half are copies of one text; the sample must hold others in about that share.
    rows = [(i, "one text again" if i % 2 else f"text {i} alone", "en") for i in range(2000)]
    seen = []
    monkeypatch.setattr(language, "fit", lambda texts, labels: seen.extend(texts))
    language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most_texts=200, pieces=1)
    assert len(seen) == 200 and 60 < len(set(seen)) < 141


def test_quality_of_held_out_documents(spark, small_dir, nothing):
    docs = documents(spark, small_dir.replace("sf0.001", "sf0.01"))
    labels = spark.read.parquet(os.path.join(small_dir.replace("sf0.001", "sf0.01"), "labels.parquet"))
    rows = docs.join(labels, "doc_id").select("doc_id", "text", (F.col("quality") == 1).alias("good"))
    model = quality.train(rows.where("doc_id % 4 != 2"))
    tests = rows.where("doc_id % 4 = 2")
    got = quality.score(tests, model).join(tests, "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == r.good for r in got]) >= 0.9
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in quality.score(odd, model).collect()}
    assert scores[1] == scores[2] and all(0 <= s <= 1 for s in scores.values())
    assert quality.train(nothing.withColumn("good", F.lit(True))) is None


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3000, 16)).astype(np.float32)
    vectors[100:160] = vectors[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [1.0, None] * 8), (5200, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest(frame, frame.where("vec_id % 50 = 0"), cell_rows=800).collect()
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1)[:, None]
    found = {}
    for r in got:
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
        assert r.score == pytest.approx(unit[r.query_id] @ unit[r.vec_id])
    hits = 0
    for q in range(0, 3000, 50):
        cosine = np.round(unit @ unit[q], 12)
        cosine[q] = -2
        hits += len(set(np.lexsort([np.arange(3000), -cosine])[:5]) & set(found[q].values()))
    assert len(found) == 60 and hits >= 0.9 * 300
    assert [found[100][i] for i in range(1, 6)] == [101, 102, 103, 104, 105]
    assert neighbours.nearest(frame.limit(0), frame.limit(0)).count() == 0
