import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionwatch.llm import common, exact_dedup, induced_sort, repeats, similarity


def test_exact_groups_equal_brute_force(docs, corpus):
    groups = defaultdict(list)
    for row in corpus:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")].append(row[0])
    want = {i: (min(ids), len(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    # Few spare bits and small owners: different texts share fingerprints and several owners answer.
    for options in ({}, {"owner_load": 7, "spare_bits": -3}):
        got = exact_dedup.duplicate_groups(docs, **options).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in got} == want
        assert all(r.kept == (r.doc_id == r.keep_id) for r in got) and len(got) == len(corpus)


def test_a_message_holds_each_fingerprint_once(spark):
    common.prepare_python(spark)
    prints = spark.range(0, 3000, 1, 2).selectExpr("id row", "shiftleft(id % 3, 60) print")
    sent = prints.mapInArrow(exact_dedup._messages(20, 1, 1 << 22), exact_dedup.MESSAGE).collect()
    assert [r["count"] for r in sent] == [3, 3] and sum(len(r.ids) for r in sent) == 3000


def test_one_of_repeated_rows_stays(docs, corpus, nothing):
    twice = docs.unionByName(docs.where("doc_id % 3 = 0"))
    kept = exact_dedup.without_copies(twice)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(ids) == sorted({r.keep_id for r in exact_dedup.duplicate_groups(docs).collect()})
    assert exact_dedup.without_copies(nothing).count() == 0


@settings(deadline=None)
@given(st.lists(st.integers(0, 2 ** 40), min_size=1, max_size=60), st.integers(0, 40))
def test_golomb_code_round_trip(values, low_bits):
    values = np.sort(np.array(values, np.uint64))
    low_bits = max(low_bits, 30)  # short quotients
    unary, low = exact_dedup.golomb_encode(values, low_bits)
    assert (exact_dedup.golomb_decode(unary, low, len(values), low_bits) == values).all()


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_groups_equal_brute_force(docs, corpus, nothing, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK", 4)  # buckets of several blocks
    sets = [shingles(r[1]) for r in corpus]
    parent, links = list(range(len(sets))), Counter()
    find = lambda x: x if parent[x] == x else find(parent[x])
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and len(a & b) >= 0.8 * len(a | b):
                links.update((i, j))
                low, high = sorted((find(i), find(j)))
                parent[high] = low
    got = {r.doc_id: (r.class_id, r.links) for r in similarity.similar_groups(docs).collect()}
    assert got == {i: (find(i), links[i]) for i in range(len(sets))}
    assert max(links.values()) > 4
    assert similarity.similar_groups(nothing).count() == 0


def test_pairs_at_the_threshold_are_linked(spark):
    # Made-up words; each text comes again with a few words appended.
    rows, want = [], {}
    for words, more, link in [(16, 3, 1), (52, 12, 1), (15, 3, 0), (51, 12, 0)]:
        text = [f"w{words}x{i}" for i in range(words + more)]
        for part in (text[:words], text):
            want[len(rows)] = link
            rows.append((len(rows), " ".join(part)))
    got = similarity.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.links for r in got} == want


def test_bands_reach_the_recall():
    bands, rows = similarity.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999 and bands * rows <= 100


@settings(deadline=None, max_examples=150)
@given(st.lists(st.integers(2, 4), min_size=1, max_size=80), st.integers(1, 9), st.sampled_from([30, 1 << 30]))
def test_repeated_starts_equal_brute_force(letters, length, memory):
    """A limit of 30 bytes moves every queue to disk and sorts the ranks by recursion."""
    text = np.array([*letters, *letters[:20], 0], np.uint8)
    raw = bytes(text)
    count = Counter(raw[i:i + length] for i in range(len(raw) - length + 1))
    want = [i + length <= len(raw) and count[raw[i:i + length]] > 1 for i in range(len(raw))]
    assert induced_sort.repeated_starts(text, length, memory).tolist() == want


def test_repeated_spans_equal_brute_force(docs, corpus, nothing):
    length = 400
    raws = {r[0]: (r[1] or "").encode() for r in corpus}
    count = Counter(x[i:i + length] for x in raws.values() for i in range(len(x) - length + 1))
    want = {}
    for i, raw in raws.items():
        covered = bytearray(len(raw))
        for at in range(len(raw) - length + 1):
            if count[raw[at:at + length]] > 1:
                covered[at:at + length] = b"x" * length
        if any(covered):
            want[i] = ([(m.start(), m.end()) for m in re.finditer(b"x+", bytes(covered))],
                       bytes(x for x, y in zip(raw, covered) if not y))
    found = repeats.repeated_spans(docs, length)
    cut = repeats.without_spans(docs, found).collect()
    assert {r.doc_id: ([tuple(x) for x in r.spans], bytes(r.kept)) for r in cut} == want
    assert len(want) > 5
    assert repeats.repeated_spans(nothing).count() == 0
