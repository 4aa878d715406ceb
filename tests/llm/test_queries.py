"""The corpus queries over made-up tables, each against an independent calculation."""

import hashlib
import re
import struct

import pytest
from tokenizers import Tokenizer

from sessionwatch.llm import bpe_automaton, fill_middle, queries


def sha(value):
    return hashlib.sha256(value.encode() if isinstance(value, str) else value).hexdigest()


@pytest.fixture(scope="module")
def made_up(spark, corpus, tmp_path_factory):
    """Documents invented for these tests, with special strings, marks, control characters and other columns."""
    odd = ["<|endoftext|>", "one <|endoftext|>  two<|endoftext|><|endoftext|>", "it's 'S   \x1c\x85　 x\n\n y \n",
           "-" * 700, "a<P>b", "<S>", "x <M", "<<S", "P>ab", "é", "\0", "tеst ß ǅ ١٢٣ ½", "<P", ">"]
    rows = [(i, x, "xx", "s", 1, "b", "z") for i, x in enumerate([r[1] for r in corpus] + odd, 5)]
    folder = str(tmp_path_factory.mktemp("tables"))
    schema = "doc_id long, text string, lang string, source string, ids long, form string, n string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder, {r[0]: r[1] or "" for r in rows}


def test_automaton_tokens_equal_the_tokenizers_library(spark, made_up):
    folder, texts = made_up
    library = Tokenizer.from_file(bpe_automaton.vocabulary_file())
    got = queries.automaton_tokens(spark, folder).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)))
        assert r.decoded_sha256 == sha(library.decode(ids, skip_special_tokens=False))


def test_few_states_give_the_same_ids(monkeypatch):
    vocabulary = bpe_automaton.read_vocabulary(bpe_automaton.vocabulary_file())
    bpe, library = bpe_automaton.AutomatonBpe(vocabulary), Tokenizer.from_file(bpe_automaton.vocabulary_file())
    monkeypatch.setattr(bpe_automaton, "MOST_STATES", 7)
    text = "internationalisation of unforeseeable consequences aaaaaaaaaaaaaaaaaaaa"
    assert bpe.encode([text])[0].tolist() == library.encode(text).ids and len(bpe.states) <= 7


def test_merges_whose_halves_never_meet_make_no_token():
    # Made up: "b c" merges first, so "ab" and "c" only meet where no "bc" was possible, which is never.
    tokens = {0: b"a", 1: b"b", 2: b"c", 3: b"bc", 4: b"ab", 5: b"abc", 6: b"aa", 7: b"aaa"}
    merges = [(1, 2, 3), (0, 1, 4), (4, 2, 5), (0, 0, 6), (6, 0, 7)]
    bpe = bpe_automaton.AutomatonBpe(bpe_automaton.Vocabulary(tokens, merges, {}))
    cases = {b"abc": [0, 3], b"ab": [4], b"aaaa": [6, 6], b"aaa": [7], b"aaaaa": [6, 7], b"": []}
    assert {w: bpe.encode_word(w) for w in cases} == cases


def middle_last_by_hand(doc_id, text):
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    h = [int(sha(f"1:{doc_id}")[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (tokens[:low], tokens[low:high], tokens[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, sha(text), sha(text)
    spm = h[3] % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(tokens), "spm" if spm else "psm", len(prefix), len(middle), sha(output), sha(text)


def test_middle_last_equals_cutting_by_hand(spark, made_up):
    folder, texts = made_up
    got = {r.doc_id: tuple(r)[1:] for r in queries.middle_last(spark, folder).collect()}
    assert got == {i: middle_last_by_hand(i, x) for i, x in texts.items()}
    assert {"plain", "psm", "spm"} == {r[1] for r in got.values()}


def test_rearranged_rows_without_id_or_rows(spark):
    rows = [(None, "some words here"), (3, "a b"), (3, "a b"), (3, None)]
    cut = fill_middle.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"), changed=100)
    back = fill_middle.restore(cut).collect()
    assert sorted((r.doc_id or 0, r.text) for r in back) == [(0, "some words here"), (3, ""), (3, "a b"), (3, "a b")]
    assert fill_middle.restore(cut.where("false")).count() == 0
