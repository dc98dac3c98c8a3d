"""Filters, packing and sharding against direct computations on small made-up rows."""

import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from icuflow.llm.decontaminate import closest_occurrence, find_benchmark_items
from icuflow.llm.packing import TextEncoder, pack_documents, plan_sequences
from icuflow.llm.pii import find_personal_data, luhn, mod97, personal_data
from icuflow.llm.sharding import shard_documents
from icuflow.llm.toxicity import learn_toxicity, score_toxicity
from icuflow.llm.url_filter import Rule, judge_addresses
from tests.llm.corpus import SCHEMA, documents, texts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# Packing


@lru_cache(1)
def tokenizer():
    return Tokenizer.from_file(TOKENIZER)


@lru_cache(1)
def encoder():
    return TextEncoder(TOKENIZER)


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab'sé1 \n\t\u00a0\u3000.,-ß漢\u0301"), max_size=30) | st.text(max_size=20) | st.just("a <|endoftext|>, b"))
def test_encoding_agrees_with_the_tokenizer_library(text):
    whole = tokenizer().encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder().encode(text), "<u4").tolist() == whole


@pytest.mark.parametrize("run", [" ", "\n", " \n", "\u3000", "a", "=", "漢"])
def test_very_long_runs_encode_like_any_text(run):
    text = f"x{run * (2_000_000 // len(run))}y"
    assert np.frombuffer(encoder().encode(text), "<u4").tolist() == tokenizer().encode(text, add_special_tokens=False).ids


def test_packing_is_a_gapless_round_trip(spark):
    rows = [*texts(), " ".join(["token"] * 9000)]
    packed = pack_documents(documents(spark, rows), TOKENIZER, capacity=256, with_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
        assert r.start == len(by_doc.setdefault(r.doc_id, [])) and (r.piece == 0 or r.length == 256)
        by_doc[r.doc_id] += r.ids
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert by_doc == {i: tokenizer().encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(rows)}
    for places in by_sequence.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    total = sum(map(len, by_doc.values()))
    assert len(by_sequence) <= total / 256 * 1.03 + 1


def test_plan_covers_every_piece_once():
    rng = np.random.default_rng(3)
    for counts in (np.zeros(65, int), np.bincount(rng.integers(1, 65, 5000), minlength=65), np.bincount([64, 33, 33, 31], minlength=65)):
        plan = plan_sequences(counts, 64)
        assert all(sum(content) <= 64 for content in plan)
        used = np.zeros(65, int)
        for content, times in plan.items():
            np.add.at(used, list(content), times)
        assert (used == counts).all()


# Sharding


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = texts() * 3
    placed = shard_documents(documents(spark, rows), 5).collect()
    assert sorted(r.doc_id for r in placed) == list(range(len(rows)))
    slots, loads, shard_of = {}, {}, {}
    for r in placed:
        data = (rows[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        assert shard_of.setdefault(data, r.shard) == r.shard
        slots.setdefault(r.shard, []).append(r.slot)
        loads[r.shard] = loads.get(r.shard, 0) + r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(loads.values()) < 1.02 * min(loads.values())


# Addresses


def test_longest_fitting_rule_decides(spark):
    rules = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/")]
    expected = {
        "http://a.Example.NET/en/x?q=/de/": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://b.example.net/de/#top": ("b.example.net", "/de/", "net/", "block"),
        "x://example.net": ("example.net", "", None, "allow"),
        "x://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "x://example.com/de/a://b": ("example.com", "/de/a://b", "example.com/de/", "block"),
        "x://m.example.com/de": ("m.example.com", "/de", None, "allow"),
        "x://?": ("", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    many = {f"http://h{i}.org/": (f"h{i}.org", "/", None, "allow") for i in range(2000)}
    urls = list({**expected, **many})
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1))
    found = judge_addresses(pages, rules).collect()
    assert {urls[r.page_id]: tuple(r)[1:] for r in found} == {**expected, **many}
    assert judge_addresses(pages.limit(0), rules).count() == 0
    listed = [Rule("block", f"h{i}.org", "/") for i in range(0, 2000, 3)]
    blocked = {r.page_id for r in judge_addresses(pages, listed).where("verdict = 'block'").collect()}
    assert blocked == {i for i, u in enumerate(urls) if u and u in many and int(re.search(r"\d+", u)[0]) % 3 == 0}


# Toxicity


def test_toxicity_is_learned_and_survives_disguise(spark):
    rows = [(i, f"{'you grumbleface and ' if i % 4 == 0 else ''}some plain words {'abcdefgh'[i % 8] * 3} again") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(900, None), (None, 1)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert set(scores) == {*range(200), 900, 901}
    assert all((score >= 0.5) == (i < 200 and i % 4 == 0) for i, score in scores.items())
    # Made-up disguises: a Cyrillic letter and digits for letters.
    disguised = spark.createDataFrame([(1, "Grumblef\u0430ce!"), (2, "GRUMBL3FAC3"), (3, "xgrumbleface")], "doc_id long, text string")
    assert [r.score >= 0.5 for r in score_toxicity(disguised, model).orderBy("doc_id").collect()] == [True, True, False]
    assert score_toxicity(docs, learn_toxicity(docs, labels.limit(0))).where("score >= 0.5").count() == 0


# Benchmark items


def edit_distance_to_substring(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        row, above = [i], row
        for j, c in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (p != c)))
    return min(row)


@settings(max_examples=200, deadline=None)
@given(st.text("abc", min_size=1, max_size=12), st.text("abc", max_size=25))
def test_closest_occurrence(pattern, text):
    assert closest_occurrence(pattern, text)[0] == edit_distance_to_substring(pattern, text)


@pytest.mark.parametrize("automaton_chars", [10**6, 100])
def test_benchmark_items_are_found_despite_edits(spark, automaton_chars):
    item = "the quick brown fox jumps over the lazy dog while seven wizards quietly box the jury in the old town hall"
    near = item.upper().replace("BROWN", "BRAUN,").replace("OLD ", "").replace(" ", "\n")
    rows = [f"intro {item} outro", f"a {near} b", item[:60], "unrelated " * 40, None, ""]
    benchmark = spark.createDataFrame([(1, item), (2, "x" * 90), (3, None), (4, "!?")], "item_id long, text string")
    found = find_benchmark_items(documents(spark, rows), benchmark, automaton_chars=automaton_chars).collect()
    assert {(r.doc_id, r.item_id): r.edits for r in found} == {(0, 1): 0, (1, 1): 6}


# Personal data

#: Numbers that only look real: test card numbers and addresses reserved for documentation.
PERSONAL = "mail a.b@example.org, a@b@c.de or x@y; ip 192.0.2.1 or 1.2.3.4.5 not 300.1.1.1; card 4111 1111-1111 1111, call +49 (30) 1234567."
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def expected_spans(text):
    found = []
    for n, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                "card": 12 <= len(digits) <= 19 and luhn(digits) if kind == "card" else None,
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if ok:
                found.append((m.start(), n, m.end(), kind))
    return [(s, e, k) for s, _, e, k in sorted(found)]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([*"a@._-+ ()0159é", "a@b.c", "1.2.3.4", "4111111111111111", "+49 30 1234567", " "]), max_size=25).map("".join))
def test_base_spans_match_their_patterns(text):
    for case in (text, PERSONAL):
        assert [(s.start, s.end, s.kind) for s in find_personal_data(case) if s.kind in BASE] == expected_spans(case)


def test_checksums_confirm_added_kinds(spark):
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765433")
    # Made-up numbers in their usual notation.
    rows = ["GB82 WEST 1234 5698 7654 32", "ssn 078-05-1120", "part 078-05-1120", None, "7" * 200_000, "a" * 200_000 + "@"]
    found = {r.doc_id: [s.kind for s in r.spans] for r in personal_data(documents(spark, rows)).collect()}
    assert found == {0: ["iban"], 1: ["id_number"], 2: [], 3: [], 4: [], 5: []}


@pytest.mark.parametrize(
    "before, number, after",
    # Published sample numbers between made-up words that look like parts of them.
    [
        ("IBAN ", "DE89370400440532013000", " BIC COBADEFFXXX"),
        ("", "GB82 WEST 1234 5698 7654 32", " 100 EUR"),
        ("ORDER AB12 ", "DE89 3704 0044 0532 0130 00", " 7"),
        ("IBAN ", "NO93 8601 1117 947", " NOK 250 DUE 2024"),
        ("IBAN ", "MA64 0115 1900 0001 2050 0053 4921", " MAD"),
    ],
)
def test_account_numbers_end_before_similar_words(before, number, after):
    spans = [(s.start, s.end) for s in find_personal_data(before + number + after) if s.kind == "iban"]
    assert spans == [(len(before), len(before + number))]


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    odd = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, None), (None, "c")], "doc_id long, text string")
    odd = odd.withColumns({c: F.lit("x") for c in ("length", "piece", "shard", "size", "unit", "score", "spans", "item_id")})
    jobs = {
        "pack": (lambda d: pack_documents(d, TOKENIZER), 3),
        "shard": (lambda d: shard_documents(d, 3), 4),
        "score": (lambda d: score_toxicity(d, learn_toxicity(d, labels)), 3),
        "find": (lambda d: find_benchmark_items(d, d.selectExpr("doc_id AS item_id", "text")), 4),
        "personal": (personal_data, 3),
    }
    for name, (job, rows) in jobs.items():
        assert (job(empty).count(), job(odd).count()) == (0, rows), name
