import random
import re
from collections import defaultdict

import pytest

from sessionwatch.llm import mixing, sharding, surrogates


def test_shards_keep_groups_and_balance_bytes(docs, corpus, nothing):
    got = sharding.balanced_shards(docs, shards=3, bundles=64).collect()
    assert sorted(r.doc_id for r in got) == [r[0] for r in corpus]
    texts = {r[0]: r[1] or "" for r in corpus}
    places, slots, load = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in got:
        assert r.size == len(texts[r.doc_id].encode()) + 1
        places[texts[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
        load[r.shard] += r.size
    assert all(len(x) == 1 for x in places.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(load.values()) - min(load.values()) <= max(r.size for r in got)
    assert sharding.balanced_shards(nothing).count() == 0


def test_longest_first_takes_the_least_loaded_shard():
    assert sharding.longest_first([(5, 1), (4, 2), (3, 3), (3, 4)], 2) == {1: 0, 2: 1, 3: 1, 4: 0}


def targets(sizes, weights=(1, 2, 3), most=3):
    """Shares by weight; what a full source can't take goes to the others, until none is too full."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        share = {s: left * weight[s] / sum(weight[x] for x in names if x not in full) for s in names if s not in full}
        new = {s for s in share if share[s] > most * sizes[s]}
        if not new:
            return share | {s: most * sizes[s] for s in full}
        full |= new


def test_mix_meets_its_targets_and_repeats(docs, corpus, nothing):
    got = mixing.mixed_copies(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in corpus:
        sizes[row[3]] += len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or ""))
    want = targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.copies <= 3 and r.taken == r.copies * r.size
        taken[r.source] += r.taken
    largest = max(r.size for r in got)
    assert all(abs(taken[s] - want[s]) <= largest / 2 for s in sizes) and len(got) == len(corpus)
    key = lambda r: r.doc_id
    assert sorted(got, key=key) == sorted(mixing.mixed_copies(docs.repartition(2)).collect(), key=key)
    assert mixing.mixed_copies(nothing).count() == 0


def test_short_documents_balance_a_long_one_beside_a_large_source(spark):
    rng = random.Random(3)
    sizes = [("large", 60)] * 4200 + [("small", rng.randint(50, 700)) for _ in range(500)] + [("small", 20000)]
    rows = [(i, source, "w " * size) for i, (source, size) in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    for seed in (11, 12, 13):
        taken, target = defaultdict(int), {}
        for r in mixing.mixed_copies(docs, seed=seed).collect():
            taken[r.source] += r.taken
            target[r.source] = r.target
        assert all(abs(taken[s] - target[s]) <= 60 for s in target), (seed, dict(taken), target)


def test_many_short_documents_balance_a_very_long_one(spark):
    short = spark.range(100_000).selectExpr("id AS doc_id", "'a' AS source", "repeat('w ', cast(3 + id % 40 AS int)) AS text")
    long = spark.range(1).selectExpr("-1L AS doc_id", "'a' AS source", "repeat('w ', 1000000) AS text")
    other = spark.range(100).selectExpr("-2 - id AS doc_id", "'b' AS source", "repeat('w ', 9000) AS text")
    got = mixing.mixed_copies(short.union(long).union(other)).groupBy("source").agg({"taken": "sum", "target": "max"}).collect()
    assert all(abs(taken - target) <= (3 if source == "a" else 4500) for source, taken, target in map(tuple, got)), got


def test_surrogates_keep_identity_type_and_format(spark, nothing):
    # Names, numbers and addresses are made up for the test; the card number is a public test number.
    rows = [(1, "Mr. John Smith met Frau MEYER and Mr Smith; г-жа Анна Иванова wrote to J.Doe7@x.org, j.doe7@X.org."),
            (2, None), (3, ""), (4, "Card 4111 1111 1111 1111 or 4111111111111111, not 4111111111111112; 10.1.2.3."),
            (5, "(212) 555-0199 and +49 30 1234 5678, version 1.2.3"), (6, "a@b.cc b@b.cc c@b.cc"), (6, "a@b.cc")]
    out = surrogates.replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    got = {r.doc_id: r.text for r in out if r.doc_id != 6}
    name = re.fullmatch(r"Mr\. (\w+) (\w+) met Frau (\w+) and Mr (\w+); г-жа (\w+) (\w+) wrote to (\S+), (\S+)\.", got[1])
    given, family, upper, again, anna, _, first, second = name.groups()
    assert family == again != "Smith" and given.endswith("n") and upper.isupper() and anna.endswith("лия")
    assert first == second and "doe" not in first
    assert got[2] is None and got[3] == ""
    spaced, plain, kept = re.fullmatch(r"Card ([\d ]{19}) or (\d{16}), not (\d{16}); [\d.]+\.", got[4]).groups()
    assert spaced.replace(" ", "") == plain != "4111111111111111" and kept == "4111111111111112"
    assert re.fullmatch(r"\(\d{3}\) \d{3}-\d{4} and \+49 \d\d \d{4} \d{4}, version 1\.2\.3", got[5])
    long, short = sorted((r.text for r in out if r.doc_id == 6), key=len, reverse=True)
    assert len(set(long.split())) == 3 and short == long.split()[0]
    assert surrogates.replace_entities(nothing, "key").count() == 0


def test_further_mentions_of_a_name_are_replaced(spark):
    # The names are made up for the test.
    rows = [(1, "Mr Smith left. Later Smith called. Mr Smith's dog knew SMITH'S car, not Smithson."),
            (2, "Mrs Ann O'Brien-Lee came; Ann and O'Brien-Lee stayed."), (3, "Smith called 10.1.2.3.")]
    out = surrogates.replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    got = {r.doc_id: r for r in out}
    names = re.fullmatch(r"Mr (\w+) left\. Later (\w+) called\. Mr (\w+)'s dog knew (\w+)'S car, not Smithson\.", got[1].text)
    assert {x.lower() for x in names.groups()} == {names[1].lower()} != {"smith"} and names[4].isupper()
    assert got[1].entities == 4
    given, family, given_again, again = re.fullmatch(r"Mrs (\w+) (\w+) came; (\w+) and (\w+) stayed\.", got[2].text).groups()
    assert given == given_again != "Ann" and family == again and got[2].entities == 3
    assert got[3].text.startswith("Smith called ") and got[3].entities == 1


def test_surrogates_that_collide_are_drawn_again(spark):
    # 3,000 one-letter addresses in as many domains share few short surrogates.
    rows = [("email", f"a@d{i}.example.org") for i in range(3000)]
    table = surrogates.surrogate_table(spark.createDataFrame(rows, "kind string, plain string"), "key").collect()
    assert len(table) == 3000 == len({r.surrogate for r in table})
    assert not {r.surrogate for r in table} & {r.plain for r in table}


def test_surrogates_of_very_long_words(spark):
    """Made-up names, addresses and numbers of a million characters."""
    size = 1_000_000
    texts = {1: "Mr Smith saw B" + "a" * size, 2: "to x@" + "a." * (size // 2) + "com now", 3: "1" * size,
             4: "Mr B" + "o" * size + " left", 5: "a@" + "b" * size, 6: "1 " * (size // 2)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_entities(rows, "key").select("doc_id", "text").collect()}
    assert "Smith" not in got[1] and got[1].endswith("a" * size) and "a.a.a" not in got[2]
    assert got[3] == texts[3] and "ooo" not in got[4] and got[5] == texts[5] and got[6] == texts[6]
