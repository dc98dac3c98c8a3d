"""Benchmark items that occur in documents, up to a share of edits.

If an item occurs with at most k edits, one of any k + 1 pieces of it occurs
unchanged. An Aho-Corasick automaton finds the pieces, and Myers' bit-parallel
edit distance checks the text around each hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuflow.llm.common import identified_texts

EDIT_SHARE = 0.06
#: Characters of benchmark text compiled into one automaton; a longer benchmark is searched in several passes.
AUTOMATON_CHARS = 20_000_000
WORDS = re.compile(r"\w+")


def plain(text: str | None) -> str:
    """Lower-case words joined by single spaces, without punctuation."""
    return " ".join(WORDS.findall((text or "").lower()))


def closest_occurrence(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance between the pattern and any substring of the text, and where that substring ends."""
    where: dict[str, int] = {}
    for i, char in enumerate(pattern):
        where[char] = where.get(char, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, score = full, 0, len(pattern)
    best, end = score, 0
    for i, char in enumerate(text, 1):
        same = where.get(char, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rises, falls = down | (full & ~(diagonal | up)), up & diagonal
        score += bool(rises & top) - bool(falls & top)
        rises, falls = rises << 1 & full, falls << 1 & full
        vertical = same | down
        up, down = falls | (full & ~(vertical | rises)), rises & vertical
        if score < best:
            best, end = score, i
    return best, end


class ItemFinder:
    """Finds items (id, text) in texts; each may differ by ``edit_share`` of its characters."""

    def __init__(self, items: list[tuple], edit_share: float = EDIT_SHARE):
        import ahocorasick

        self.items = [(item_id, words, int(len(words) * edit_share)) for item_id, text in items if (words := plain(text))]
        places: dict[str, list] = {}
        for n, (_, words, budget) in enumerate(self.items):
            cuts = [len(words) * i // (budget + 1) for i in range(budget + 2)]
            for start, stop in zip(cuts, cuts[1:]):
                places.setdefault(words[start:stop], []).append((n, start))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple]:
        """Closest occurrence of every item found: (item id, edits, position of its end in the plain text)."""
        if not self.items or not text:
            return []
        words = plain(text)
        best: dict[int, tuple[int, int]] = {}
        tried = set()
        for last, (size, places) in self.automaton.iter(words):
            for n, offset in places:
                _, item, budget = self.items[n]
                start = last + 1 - size - offset
                spot = (n, start // (budget + 1))
                if best.get(n, (1,))[0] == 0 or spot in tried:
                    continue
                tried.add(spot)
                # All starts that share the spot lie within one budget of each other.
                begin = max(0, (spot[1] * (budget + 1)) - budget)
                edits, end = closest_occurrence(item, words[begin : start + len(item) + 2 * budget + 1])
                if edits <= budget and edits < best.get(n, (budget + 1,))[0]:
                    best[n] = (edits, begin + end)
        return [(self.items[n][0], *found) for n, found in sorted(best.items())]


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE, automaton_chars: int = AUTOMATON_CHARS
) -> DataFrame:
    """Occurrences of benchmark items (item_id, text) in documents (doc_id, text).

    Returns doc_id, item_id, edits and position (where the closest occurrence
    ends among the document's plain words), one row per document row and item.
    Case, punctuation and spacing are ignored. Null or wordless texts and items
    match nothing; an item repeated in the benchmark is reported each time. Rows
    without a doc_id or item_id are left out.

    The benchmark reaches the executors in parts of at most about
    ``automaton_chars`` characters, each matched against all documents.
    """
    doc_id, item_id = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {doc_id}, item_id {item_id}, edits int, position long"
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-size // automaton_chars) or 1
    found = None
    for part in range(parts):
        mine = benchmark.where("item_id IS NOT NULL").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        items = [tuple(row) for row in mine.select("item_id", "text").collect()]

        def search(batches: Iterator[pd.DataFrame], items=items) -> Iterator[pd.DataFrame]:
            finder = ItemFinder(items, edit_share)
            for batch in batches:
                rows = [(doc, *hit) for doc, text in zip(batch["doc_id"], batch["text"]) for hit in finder.find(text)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits", "position"])

        hits = identified_texts(docs).mapInPandas(search, schema)
        found = hits if found is None else found.union(hits)
    return found
