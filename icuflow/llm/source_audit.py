"""How far the sources of each language differ in their use of words.

Identical texts of a language are collapsed first, with the number of copies
that each source has, and split into terms once. Sources are then compared
through the terms they use: what a term that neither uses adds is the same for
all such terms and is added at once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from icuflow.llm.common import Scratch, text_of

#: A language keeps the terms that occur in at least so many of its documents.
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
#: Shares are whole numbers of one part in so many.
SHARE_UNITS = 1_000_000_000

#: Lower-cases A-Z and turns all other ASCII characters than letters into spaces.
LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    """Runs of ASCII letters and non-ASCII characters, only A-Z lower-cased."""
    return text.encode().translate(LETTERS).split()


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Each distinct text of a language with the copies that its sources have: lang, text, sources.

    Copies are counted by the texts' digests, so that only one copy of a text travels.
    """
    docs = docs.withColumn("digest", F.sha2("text", 256))
    copies = docs.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("copies"))
    copies = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
    texts = docs.groupBy("lang", "digest").agg(F.any_value("text").alias("text"))
    return texts.join(copies, ["lang", "digest"]).select("lang", "text", "sources")


def count_terms(docs: DataFrame) -> DataFrame:
    """Terms of each language with the documents that hold them and all their occurrences.

    Columns: lang, term, documents, occurrences, and by_source, which lists the
    occurrences in each source that uses the term. Each distinct text is split
    once, however many copies its sources have.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tallies: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
            for lang, text, sources in zip(batch["lang"], batch["text"], batch["sources"]):
                terms = terms_of(text)
                once = set(terms)
                for held in sources:
                    occurrences, documents = tallies[lang, held["source"], held["copies"]]
                    occurrences.update(terms)
                    documents.update(once)
            for (lang, source, times), (occurrences, documents) in tallies.items():
                rows = [(lang, source, term.decode(), times * n, times * documents[term]) for term, n in occurrences.items()]
                yield pd.DataFrame(rows, columns=["lang", "source", "term", "occurrences", "documents"])

    counted = distinct_texts(docs).mapInPandas(count, "lang string, source string, term string, occurrences long, documents long")
    # Each task has added up its own texts. Dealt by term, the rest needs no further shuffle.
    totals = [F.sum(column).alias(column) for column in ("documents", "occurrences")]
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(*totals)
    listed = F.collect_list(F.struct("source", "occurrences")).alias("by_source")
    return by_source.groupBy("lang", "term").agg(*totals, listed)


def share(occurrences: Column, all_occurrences: Column, terms: Column) -> Column:
    """A term's smoothed share of all occurrences, from 1 to one more than SHARE_UNITS, rounded down."""
    units = F.lit(SHARE_UNITS).cast("decimal(10,0)") * (occurrences + 1).cast("decimal(19,0)")
    return 1 + F.call_function("div", units, (all_occurrences + terms).cast("decimal(19,0)"))


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _against_all_terms(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Per language and ordered pair of sources, the sum of ``divergence`` over all terms that the language keeps.

    Everything is added relative to a pair of sources that use no term. Terms
    with equal occurrences count alike, so they are grouped before any share is
    worked out. These groups grow with the texts, far beyond what the size of the
    compressed terms lets Spark expect, so they are merged with the pairs of
    sources and never broadcast.
    """

    def side(name: str) -> DataFrame:
        return groups.select("lang", *[F.col(c).alias(f"{c}_{name}") for c in ("source", "size", "unused")], "terms")

    def share_of(name: str) -> Column:
        return share(F.col(f"occurrences_{name}"), F.col(f"size_{name}"), F.col("terms"))

    pairs = side("a").join(side("b").drop("terms"), "lang").where("source_a <> source_b")
    neither = divergence(F.col("unused_a"), F.col("unused_b"))
    base = pairs.select("lang", "source_a", "source_b", (F.col("terms") * neither).alias("value"))

    used = kept.select("lang", F.inline("by_source"), "by_source").withColumnsRenamed({"source": "source_a", "occurrences": "occurrences_a"})
    # A term that one source uses counts against the other's unused share.
    levels = used.groupBy("lang", "source_a", "occurrences_a").agg(F.count(F.lit(1)).alias("n"))
    levels = levels.hint("merge").join(pairs, ["lang", "source_a"]).withColumn("p", share_of("a"))
    forth = divergence(F.col("p"), F.col("unused_b")) - neither
    back = divergence(F.col("unused_b"), F.col("p")) - divergence(F.col("unused_b"), F.col("unused_a"))
    alone = levels.select("lang", "source_a", "source_b", (F.col("n") * forth).alias("value")).unionAll(
        levels.select("lang", "source_b", "source_a", (F.col("n") * back).alias("value"))
    )

    # Where both use it, those two amounts give way to the real one.
    both = used.select("lang", "source_a", "occurrences_a", F.inline("by_source")).where("source_a <> source")
    both = both.withColumnsRenamed({"source": "source_b", "occurrences": "occurrences_b"})
    both = both.groupBy("lang", "source_a", "source_b", "occurrences_a", "occurrences_b").agg(F.count(F.lit(1)).alias("n"))
    both = both.hint("merge").join(pairs, ["lang", "source_a", "source_b"]).withColumns({"p": share_of("a"), "q": share_of("b")})
    real = divergence(F.col("p"), F.col("q")) - divergence(F.col("p"), F.col("unused_b")) - divergence(F.col("unused_a"), F.col("q")) + neither
    together = both.select("lang", "source_a", "source_b", (F.col("n") * real).alias("value"))
    return base.unionAll(alone).unionAll(together).groupBy("lang", "source_a", "source_b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compares the sources of each language of documents (text, lang, source), null values as empty ones.

    Returns lang, source, part, item, value and rank. Part ``pair`` has every
    other source of the language as item, and how far its shares of all kept
    terms are from the source's. Part ``term`` has the ``top_terms`` terms that
    the source uses more than its language does. Ranks go from the largest
    value down, equal values by item. A source without terms takes part in
    pairs, and a language's only source has none. All arithmetic is in whole
    numbers. Rows may repeat; other columns are ignored; an empty table gives an
    empty result.
    """
    scratch = Scratch(docs.sparkSession, "sources")
    docs = docs.select(*[text_of(column).alias(column) for column in ("lang", "source", "text")])
    kept = scratch.store(count_terms(docs).where(F.col("documents") >= least_documents), "terms")

    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("occurrences").alias("lang_size"))
    sizes = kept.select("lang", F.inline("by_source")).groupBy("lang", "source").agg(F.sum("occurrences").alias("size"))
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["size", "terms", "lang_size"])
    unused = F.when(F.col("terms") > 0, share(F.lit(0), F.col("size"), F.col("terms"))).otherwise(1)
    groups = scratch.store(groups.withColumn("unused", unused), "groups")

    pairs = _against_all_terms(kept, groups).toDF("lang", "source", "item", "value").withColumn("part", F.lit("pair"))
    used = kept.select("lang", "term", F.col("occurrences").alias("all"), F.inline("by_source")).join(groups, ["lang", "source"])
    p = share(F.col("occurrences"), F.col("size"), F.col("terms"))
    q = share(F.col("all"), F.col("lang_size"), F.col("terms"))
    typical = used.select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    typical = typical.select("lang", "source", "item", divergence(F.col("p"), F.col("q")).alias("value"), F.lit("term").alias("part"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = pairs.withColumn("rank", rank).unionByName(typical.withColumn("rank", rank).where(F.col("rank") <= top_terms))
    return ranked.select("lang", "source", "part", "item", "value", "rank")
