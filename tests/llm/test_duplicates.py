"""Deduplication operators against direct comparisons of all texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from icuflow.llm.exact_dedup import equal_text_groups
from icuflow.llm.jaccard_join import similar_documents
from icuflow.llm.phrase_dedup import remove_repeated_passages
from icuflow.llm.repeat_dedup import maximal_repeats, remove_repeated_strings
from icuflow.llm.rolling import word_hashes
from tests.llm.corpus import SCHEMA, documents, texts

SPACES = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("block_bytes", [7, 64, 16384])
def test_equal_texts_share_a_group(spark, block_bytes):
    rows = texts()
    found = {r.doc_id: (r.keep_id, r.group_size) for r in equal_text_groups(documents(spark, rows), block_bytes).collect()}
    for i, text in enumerate(rows):
        same = [j for j, other in enumerate(rows) if (other or "") == (text or "")]
        assert found[i] == (max(same), len(same))


def test_blocks_that_share_a_fingerprint_are_told_apart(spark):
    rows = ["abcd" * 9, "abce" * 9, "abcd" * 9, "zzzz", "yyyy", "zzzz"]
    found = equal_text_groups(documents(spark, rows), 8, fingerprint=F.length).collect()
    assert {r.doc_id: r.keep_id for r in found} == {0: 2, 1: 1, 2: 2, 3: 5, 4: 4, 5: 5}


def expected_components(rows):
    sets = []
    for text in rows:
        w = SPACES.findall(lower(text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("members, rounds", [(200, 3), (2, 1)])
def test_similar_documents_are_connected(spark, monkeypatch, members, rounds):
    monkeypatch.setattr("icuflow.llm.jaccard_join.GROUP_MEMBERS", members)
    monkeypatch.setattr("icuflow.llm.jaccard_join.GROUPING_ROUNDS", rounds)
    for seed in (1, 2):
        rows = texts(seed)
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(spark, rows)).collect()}
        assert found == expected_components(rows)


def expected_kept_words(rows, window):
    listed = [SPACES.findall(text or "") for text in rows]
    seen = {}
    for w in listed:
        for i in range(len(w) - window + 1):
            key = tuple(w[i : i + window])
            seen[key] = seen.get(key, 0) + 1
    out = {}
    for doc, w in enumerate(listed):
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(window)}
        out[doc] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def test_words_of_repeated_passages_are_removed(spark):
    rows = texts()
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(documents(spark, rows)).collect()}
    assert found == expected_kept_words(rows, 35)


def words_with_equal_polynomials(letters):
    """Two different words for which a polynomial over their characters, modulo a power of two, gives the same value."""
    word = letters
    for _ in range(12):
        word += word.translate(str.maketrans("ab", "ba"))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_different_long_words_stay_different(spark):
    one, other = words_with_equal_polynomials("a")
    passage = [f"v{i}" for i in range(34)]
    docs = documents(spark, [" ".join([one, *passage]), " ".join([other, *passage]), one, other])
    assert {r.n_removed for r in remove_repeated_passages(docs).collect()} == {0}
    assert {r.doc_id: r.component_id for r in similar_documents(docs).where("doc_id > 1").collect()} == {2: 2, 3: 3}


def test_word_hashes_tell_all_words_apart():
    words = {w for size in range(1, 12) for w in (b"a" * size, b"a" * (size - 1) + b"b", b"\0" * size, b"a" + b"\0" * size, bytes(range(33, 33 + size)))}
    for seed in (0, 12345):
        hashes = word_hashes(b" \n".join(words) + b"\t", seed)
        assert len(hashes) == len(words) == len(set(hashes.tolist()))
    assert word_hashes(b"one two one").tolist()[::2] == [word_hashes(b"one")[0]] * 2 and len(word_hashes(b"")) == 0


def expected_kept_bytes(rows, least):
    seen, out = set(), {}
    for doc, text in enumerate(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - least + 1):
            string = data[i : i + least]
            if string in seen:
                gone[i : i + least] = b"\1" * least
            seen.add(string)
        out[doc] = (len(data), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("crowded", [100_000, 3])
def test_later_occurrences_of_strings_are_removed(spark, monkeypatch, crowded):
    monkeypatch.setattr("icuflow.llm.repeat_dedup.CROWDED_ANCHOR", crowded)
    rows = texts()
    found = {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept)) for r in remove_repeated_strings(documents(spark, rows)).collect()}
    assert found == expected_kept_bytes(rows, 100)


def test_short_strings_of_few_characters_repeat_in_every_way(spark):
    rng = random.Random(5)
    rows = ["".join(rng.choices("ab\0é", k=rng.randrange(60))) for _ in range(40)] + ["\0" * 50, "a" * 50, "a" * 30 + "\0" * 9]
    found = {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept)) for r in remove_repeated_strings(documents(spark, rows), 7, 3).collect()}
    assert found == expected_kept_bytes(rows, 7)


def test_maximal_repeats():
    assert maximal_repeats(b"xabcdey--zabcdew..abcq", 3) == [(5, [1, 10]), (3, [1, 10, 18])]
    assert maximal_repeats(b"", 3) == []
    assert maximal_repeats(b"aaaa", 2) == [(3, [0, 1]), (2, [0, 1, 2])]


@pytest.mark.parametrize("operator", [equal_text_groups, similar_documents, remove_repeated_passages, remove_repeated_strings])
def test_odd_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    long = " ".join(f"v{i}" for i in range(80))
    rows = [(1, long), (1, long), (2, long), (2, None), (None, "no id"), (3, None), (4, "")]
    odd = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(0) for c in ("anchor", "class", "name", "level", "start")})
    assert {r.doc_id for r in operator(odd).collect()} >= {1, 2, 3, 4}
