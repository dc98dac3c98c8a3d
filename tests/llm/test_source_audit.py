"""Differences between sources against a direct computation over all terms, on small made-up texts."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from icuflow.llm.source_audit import share, source_divergence, terms_of
from tests.llm.corpus import SCHEMA, texts

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def lower(term):
    return re.sub("[A-Z]", lambda m: m[0].lower(), term)


def made_up_documents():
    """Texts of several languages and sources, many of them copies, and some with null columns."""
    rows = []
    for i, text in enumerate(texts(5) * 3):
        words = re.sub("[0-9]", lambda m: "abcdefghij"[int(m[0])], text or "") if text is not None else None
        rows.append((i, words, ["en", "de", None][i % 7 % 3], [None, "", "web", "Web", "books", "news"][i % 11 % 6], i))
    rows += [(900 + i, "only here É é x İ", "xx", "one", 0) for i in range(4)]
    return rows + [(950, "12 34", "yy", "a", 0), (951, None, "yy", "b", 0), (952, "Wa wa", "en", "quiet", 0), (953, "", "en", "silent", 0)]


def expected_rows(rows, least, top):
    counts, seen = {}, {}
    for _, text, lang, source, _ in rows:
        terms = Counter(map(lower, TERM.findall(text or "")))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        seen.setdefault(lang or "", Counter()).update(set(terms))
    out = set()
    for lang, sources in counts.items():
        kept = [t for t, n in seen[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        of_lang = shares(sum(sources.values(), Counter()))
        of_source = {s: shares(c) for s, c in sources.items()}
        for source, p in of_source.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other) for other, q in of_source.items() if other != source]
            typical = [((p[t] - of_lang[t]) ** 2 // of_lang[t], t) for t in kept if sources[source][t] and p[t] > of_lang[t]]
            for part, items, limit in (("pair", pairs, None), ("term", typical, top)):
                ranked = sorted(items, key=lambda i: (-i[0], i[1].encode()))[:limit]
                out |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("least, top", [(3, 200), (1, 5)])
def test_sources_are_compared_over_all_terms(spark, least, top):
    rows = made_up_documents()
    table = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit(1) for c in ("copies", "term", "p", "a")})
    found = [tuple(r) for r in source_divergence(table.repartition(6), least, top).collect()]
    assert len(found) == len(set(found)) and set(found) == expected_rows(rows, least, top)


def test_terms():
    text = "It's É-x3y_Z ß[a]{b}\x7fc\x00İ"
    assert [t.decode() for t in terms_of(text)] == [lower(t) for t in TERM.findall(text)]


def test_shares_of_very_many_occurrences_are_exact(spark):
    count, total, terms = 3 * 10**14 + 7, 10**15 + 1, 12_345_678
    row = spark.range(1).select(share(F.lit(count), F.lit(total), F.lit(terms))).first()
    assert row[0] == 1 + 10**9 * (count + 1) // (total + terms)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_groups_of_terms_are_never_broadcast(spark, capsys):
    found = source_divergence(spark.createDataFrame(made_up_documents(), SCHEMA), 1)
    found.explain()
    assert not re.search(r"BroadcastExchange.*\n.*HashAggregate\(.*occurrences_a", capsys.readouterr().out)
