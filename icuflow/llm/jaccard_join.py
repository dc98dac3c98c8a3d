"""Exact Jaccard similarity join on word shingles, through a token-group matrix.

Similar documents are partitioned into groups, and each group keeps the union
of its members' tokens. A document can only be similar to a member if the union
holds enough of its tokens, so most groups are never opened. The same bound,
taken over the whole corpus, first sets aside all documents that cannot be
similar to any other. Only what connects groups is looked for: documents that
are known to belong together are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from icuflow.llm.common import Scratch, identified_texts, linked_groups
from icuflow.llm.rolling import MULTIPLIER, Powers, window_hashes, word_hashes

SHINGLE_WORDS = 5
#: Similarity threshold in hundredths: documents link if 100 * intersection >= 75 * union.
THRESHOLD = 75
#: Tokens below this hash share are counted over the corpus; it must exceed 1 - threshold.
COUNTED_SHARE = 3 / 8
GROUP_MEMBERS = 200
GROUPING_ROUNDS = 3
#: Documents handled by one call on grouped data, about.
MEMBERS_AT_ONCE = 2_000


class Shingler:
    """The sorted distinct shingle hashes of a text; A-Z count as a-z."""

    def __init__(self, width: int = SHINGLE_WORDS):
        self.width, self.powers = width, Powers()

    def tokens(self, text: str) -> np.ndarray:
        words = word_hashes(text.encode().lower())
        if not len(words):
            return np.zeros(0, np.int64)
        return np.unique(window_hashes(words, min(self.width, len(words)), self.powers).view(np.int64))


def needed(size: int | np.ndarray, threshold: int = THRESHOLD) -> int | np.ndarray:
    """Fewest tokens that a set of this size shares with any similar one."""
    return -(-size * threshold // 100)


def similar_pairs(queries: list[np.ndarray], members: list[np.ndarray], threshold: int = THRESHOLD) -> Iterator[tuple[int, int]]:
    """Pairs (query, member) of similar token sets; only queries that the members' union covers enough are compared."""
    sizes = np.array([len(m) for m in members])
    tokens = np.concatenate(members)
    order = np.argsort(tokens, kind="stable")
    holder = np.repeat(np.arange(len(members)), sizes)[order]
    union, first = np.unique(tokens[order], return_index=True)
    until = np.append(first[1:], len(tokens))
    for q, query in enumerate(queries):
        at = np.minimum(np.searchsorted(union, query), len(union) - 1)
        at = at[union[at] == query]
        if len(at) < needed(len(query), threshold):
            continue
        counts = until[at] - first[at]
        places = np.repeat(first[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(holder[places], minlength=len(members))
        for m in np.flatnonzero(100 * shared >= threshold * (len(query) + sizes - shared)).tolist():
            yield q, m


def similar_documents(docs: DataFrame, threshold: int = THRESHOLD, width: int = SHINGLE_WORDS) -> DataFrame:
    """Groups documents (doc_id, text) connected by links of similar shingle sets.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    lead to, the document's own included. A text with fewer words than a shingle
    is one shingle. Null, empty and blank texts have none and stay alone. Rows
    that repeat a doc_id are returned each, with what the smallest set of the
    id's links lead to; rows without a doc_id are left out. No pair is skipped,
    however common its words.
    """
    if width < 1 or not 100 * (1 - COUNTED_SHARE) < threshold <= 100:
        raise ValueError(f"threshold must lie above {100 * (1 - COUNTED_SHARE)} and up to 100")
    scratch = Scratch(docs.sparkSession, "similar")
    docs = identified_texts(docs)
    sketches = _sketches(docs, width, scratch)
    # Documents with equal sets are one class, named by their smallest id.
    classes = sketches.where("n_shingles > 0").groupBy("content", "n_shingles").agg(F.min("doc_id").alias("class"))
    classes = scratch.store(classes, "classes")
    sets = _candidate_sets(docs, sketches, classes, threshold, width, scratch)
    sketched = scratch.store(sketches.drop("counted"), "documents")
    for table in ("sketches", "chosen-sets"):
        scratch.drop(table)

    links = scratch.store(_links_within_groups(sets, threshold), "links-within", large=True)
    known = linked_groups(links, scratch, "known")
    across = scratch.store(_links_across_groups(sets, known, threshold, scratch), "links-across")
    roots = linked_groups(links.union(across), scratch, "all").withColumnRenamed("node", "class")

    component = F.coalesce("root", "class", "doc_id").alias("component_id")
    return (
        sketched.join(classes, ["content", "n_shingles"], "left")
        .join(roots, "class", "left")
        .select("doc_id", F.col("n_shingles").cast("long"), component)
    )


def _sketches(docs: DataFrame, width: int, scratch: Scratch) -> DataFrame:
    """Per document: n_shingles, content (hash of the whole set), and the tokens to count over the corpus.

    Of equal sets met by one task, only the first carries tokens.
    """
    limit = int(COUNTED_SHARE * 2**64) - 2**63
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, met = Shingler(width), set()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                tokens = shingler.tokens(text)
                content = xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63)
                counted = None if content in met else tokens[: np.searchsorted(tokens, limit)]
                met.add(content)
                rows.append((doc, len(tokens), content, counted))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "content", "counted"])

    return scratch.store(docs.mapInPandas(sketch, f"doc_id {doc_id}, n_shingles int, content long, counted array<long>"), "sketches")


def _in_other_sets(tokens: DataFrame, owner: str) -> DataFrame:
    """Rows (owner, token) whose token also occurs under another owner."""
    same = Window.partitionBy("token")
    compared = tokens.withColumns({"low": F.min(owner).over(same), "high": F.max(owner).over(same)})
    return compared.where("low <> high").select(owner, "token")


def _candidate_sets(
    docs: DataFrame, sketches: DataFrame, classes: DataFrame, threshold: int, width: int, scratch: Scratch
) -> DataFrame:
    """Token sets (class, tokens) of the classes that share enough tokens with all others together."""
    carried = sketches.where("counted IS NOT NULL AND n_shingles > 0")
    shared = _in_other_sets(carried.select("content", F.explode("counted").alias("token")), "content")
    shared = shared.groupBy("content").agg(F.count(F.lit(1)).alias("shared"))
    own = carried.groupBy("content", "n_shingles").agg(F.count(F.lit(1)).alias("copies"), F.max(F.size("counted")).alias("counted"))
    # At most this many tokens of a set are missing from a similar one, wherever their hashes lie.
    missing = F.col("n_shingles") - F.ceil(F.col("n_shingles") * threshold / 100)
    enough = F.coalesce(F.col("shared") / F.col("copies"), F.lit(0)) >= F.col("counted") - missing
    chosen = own.join(shared, "content", "left").where(enough).join(classes, ["content", "n_shingles"])
    chosen = scratch.store(chosen.select("class"), "chosen", large=True)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(width)
        for batch in batches:
            yield pd.DataFrame({"class": batch["doc_id"], "tokens": batch["text"].map(shingler.tokens)})

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    chosen = docs.join(chosen.withColumnRenamed("class", "doc_id"), "doc_id")
    sets = chosen.mapInPandas(extract, f"class {doc_id}, tokens array<long>").dropDuplicates(["class"])
    sets = scratch.store(sets, "chosen-sets", large=True)
    shared = _in_other_sets(sets.select("class", F.explode("tokens").alias("token")), "class")
    enough = F.count(F.lit(1)).alias("shared")
    sets = sets.join(shared.groupBy("class").agg(enough), "class")
    return scratch.store(sets.where(F.col("shared") >= F.ceil(F.size("tokens") * threshold / 100)).drop("shared"), "sets", large=True)


def _links_within_groups(sets: DataFrame, threshold: int) -> DataFrame:
    """Links (a, b) between members of small groups: sets with an equal least token, in several orders of the tokens."""
    orders = [pow(MULTIPLIER, 2 * i + 1, 1 << 64) for i in range(GROUPING_ROUNDS)]

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, order in enumerate(orders):
                least = [(t.view(np.uint64) * np.uint64(order)).min().view(np.int64) for t in batch["tokens"]]
                yield pd.DataFrame({"class": batch["class"], "round": i, "least": least})

    node = sets.schema["class"].dataType.simpleString()
    keyed = sets.mapInPandas(keys, f"class {node}, round int, least long")
    sizes = keyed.groupBy("round", "least").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    split = F.pmod(F.xxhash64("class", "round"), F.ceil(F.col("members") / GROUP_MEMBERS))
    keyed = keyed.join(sizes, ["round", "least"]).select("class", F.xxhash64("round", "least", split).alias("group"))
    buckets = sets.count() * GROUPING_ROUNDS // MEMBERS_AT_ONCE + 1

    def link(members: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in members.groupby("group"):
            names, tokens = group["class"].tolist(), group["tokens"].tolist()
            found += [(names[b], names[a]) for a, b in _spanning(similar_pairs(tokens, tokens, threshold), len(names))]
        return pd.DataFrame(found, columns=["a", "b"])

    members = keyed.join(sets, "class")
    return members.groupBy(F.pmod("group", F.lit(buckets))).applyInPandas(link, f"a {node}, b {node}")


def _spanning(pairs: Iterator[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """The pairs that first connect two parts; the others add nothing to what belongs together."""
    part = list(range(size))

    def root(i: int) -> int:
        while part[i] != i:
            part[i] = i = part[part[i]]
        return i

    kept = []
    for a, b in pairs:
        if root(a) != root(b):
            part[root(a)] = root(b)
            kept.append((a, b))
    return kept


def _links_across_groups(sets: DataFrame, known: DataFrame, threshold: int, scratch: Scratch) -> DataFrame:
    """Links (a, b) between different groups, of which each is now connected in itself.

    Only tokens that several groups hold can link them, so sets with too few of
    those are left out. Of the others, similar ones share one of their rarest
    such tokens: as many as may still be missing, and one more. The matrix of
    those tokens and the groups that hold them yields the groups to try for each
    document: in order of rarity, the first token that two sets share bounds their
    overlap by what follows it in either, and that must suffice for both sizes.
    The documents of smaller groups look into larger ones, and not the other way
    round.
    """
    node = sets.schema["class"].dataType.simpleString()
    grouped = sets.join(known.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    held = grouped.select("class", "root", F.explode("tokens").alias("token"))
    holders = held.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("holders"))
    common = held.join(holders.where("low <> high").select("token", "holders"), "token")
    common = common.groupBy("class").agg(F.sort_array(F.collect_list(F.struct("holders", "token"))).alias("common"))
    spare = F.size("common") - F.ceil(F.size("tokens") * threshold / 100)
    grouped = grouped.join(common, "class").withColumn("spare", spare.cast("int")).where("spare >= 0")

    sizes = known.groupBy("root").agg(F.count(F.lit(1)).alias("members"))
    members = F.coalesce("members", F.lit(1))
    part = F.pmod(F.xxhash64("class"), F.ceil(members / GROUP_MEMBERS))
    grouped = grouped.join(sizes, "root", "left").select(
        "class", "tokens", F.struct(members.alias("members"), "root").alias("rank"), F.xxhash64("root", part).alias("group"),
        F.size("common").alias("common"), F.slice("common.token", F.lit(1), F.col("spare") + 1).alias("rarest"),
    )
    grouped = scratch.store(grouped, "grouped", large=True)

    # Similar sets: (100 + threshold) * overlap >= threshold * (size + other size). With at most the tokens from
    # here on shared, "room" is what that leaves for threshold * other size.
    cells = grouped.select("class", "group", "rank", F.size("tokens").alias("size"), "common", F.posexplode("rarest").alias("at", "token"))
    cells = cells.withColumn("room", (100 + threshold) * (F.col("common") - F.col("at")) - threshold * F.col("size"))
    matrix = cells.groupBy("group", "rank", "token").agg(F.min("size").alias("least"), F.max("room").alias("group_room"))
    queries = cells.select("class", F.col("rank").alias("own"), "token", "size", "room")
    fits = (F.col("room") >= threshold * F.col("least")) & (F.col("group_room") >= threshold * F.col("size"))
    tries = queries.join(matrix, "token").where((F.col("own") < F.col("rank")) & fits).select("class", "group").distinct()
    tries = scratch.store(tries, "tries", large=True)
    buckets = grouped.count() // MEMBERS_AT_ONCE + 1

    def open_groups(members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found, by_group = [], dict(list(members.groupby("group")))
        for name, asking in queries.explode("asked").groupby("asked"):
            names, tokens = asking["query"].tolist(), asking["query_tokens"].tolist()
            group = by_group[name]
            inside = group["class"].tolist()
            seen = set()
            for q, m in similar_pairs(tokens, group["tokens"].tolist(), threshold):
                if q not in seen:
                    seen.add(q)
                    found.append((names[q], inside[m]))
        return pd.DataFrame(found, columns=["a", "b"])

    # A document's tokens travel once to each bucket of groups, however many of them it is tried on.
    asking = tries.groupBy("class", F.pmod("group", F.lit(buckets)).alias("bucket")).agg(F.collect_list("group").alias("asked"))
    asking = asking.join(grouped.select("class", "tokens"), "class").toDF("query", "bucket", "asked", "query_tokens")
    opened = grouped.join(tries.select("group").distinct(), "group", "left_semi").select("group", "class", "tokens")
    opened = opened.groupBy(F.pmod("group", F.lit(buckets)))
    return opened.cogroup(asking.groupBy("bucket")).applyInPandas(open_groups, f"a {node}, b {node}")
