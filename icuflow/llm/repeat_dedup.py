"""Removal of byte strings that occurred earlier in a corpus, by enhanced suffix arrays.

Anchors that recur mark where repetition is possible, and bring the text
around all of their occurrences together. There the suffixes are sorted, and
the lengths of common prefixes between neighbours span a tree of intervals:
each interval is a string with all of its occurrences. An interval whose
members have different left neighbours cannot be extended to the left, so its
string is the start of a maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuflow.llm.common import Scratch, identified_texts
from icuflow.llm.rolling import Powers, anchor_of_windows, recurring_anchors, window_hashes

MIN_BYTES = 100
ANCHOR_BYTES = 32
#: Segments whose suffixes are sorted together, about; and anchors with more segments than that are compared string by string.
SEGMENTS_AT_ONCE = 4_000
CROWDED_ANCHOR = 100_000
END = b"\xff"


def suffix_array(text: bytes, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order of their first ``depth`` bytes (ties by position), and common prefixes of neighbours, up to ``depth``."""
    data = np.frombuffer(text + bytes(depth), np.uint8)
    rows = np.lib.stride_tricks.sliding_window_view(data, depth)[: len(text)]
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{depth}").ravel(), kind="stable")
    return order, common_prefixes(rows[order])


def common_prefixes(rows: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row and the one before it; 0 for the first."""
    differs = rows[1:] != rows[:-1]
    lengths = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
    return np.concatenate([[0], lengths])


def repeat_intervals(common: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Intervals (length, first, last) of the common-prefix tree with strings of at least ``least`` bytes, by a stack scan."""
    stack = [(0, 0)]
    for i, length in enumerate([*common[1:].tolist(), 0], 1):
        first = i - 1
        while stack and stack[-1][0] > length:
            depth, first = stack.pop()
            if depth >= least:
                yield depth, first, i - 1
        if not stack or stack[-1][0] < length:
            stack.append((length, first))


def repeat_groups(order: np.ndarray, common: np.ndarray, before: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Strings of at least ``least`` bytes that occur more than once and cannot be extended either way, with all their starts.

    ``order`` and ``common`` are a suffix array and its common prefixes; ``before``
    tells what precedes each suffix. An interval of the common-prefix tree cannot
    be extended to the right, and not to the left if its members differ there.
    """
    left = before[order]
    changes = np.cumsum(np.append(False, left[1:] != left[:-1])).tolist()
    for length, first, last in repeat_intervals(common, least):
        if changes[first] != changes[last]:
            yield length, order[first : last + 1]


def maximal_repeats(text: bytes, least: int) -> list[tuple[int, list[int]]]:
    """The repeat groups of one text: (length, all starts), longest first."""
    before = np.append(-1, np.frombuffer(text, np.uint8).astype(int))
    groups = repeat_groups(*suffix_array(text, len(text) or 1), before, least)
    return sorted(((length, sorted(starts.tolist())) for length, starts in groups), key=lambda group: (-group[0], group[1]))


def _segments(docs: DataFrame, least: int, anchor: int, scratch: Scratch) -> DataFrame:
    """Text around recurring anchors: anchor, doc_id, segment, and where its first and last string start (start, last).

    A string of ``least`` bytes belongs to the anchor that it selects. A segment
    joins the neighbouring strings of one anchor, so each string is in one
    segment, and equal strings are in segments of equal anchors.
    """
    span = least - anchor + 1

    def anchors_of():
        powers = Powers()

        def anchors(text: str) -> np.ndarray:
            hashes = _byte_hashes(text.encode(), anchor, powers)
            return hashes[np.unique(anchor_of_windows(hashes, span))]

        return anchors

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = Powers()
        for batch in batches:
            rows = []
            for doc, text, recurring in zip(batch["doc_id"], batch["text"], batch["anchors"]):
                data = text.encode()
                hashes = _byte_hashes(data, anchor, powers)
                selected = anchor_of_windows(hashes, span)
                first = np.flatnonzero(np.diff(selected, prepend=-1))
                last = np.append(first[1:], len(selected)) - 1
                names = hashes[selected[first]]
                keep = np.isin(names, recurring.view(np.uint64))
                for name, a, b in zip(names[keep].view(np.int64).tolist(), first[keep].tolist(), last[keep].tolist()):
                    rows.append((name, doc, a, b, data[a : b + least]))
            yield pd.DataFrame(rows, columns=["anchor", "doc_id", "start", "last", "segment"])

    recurring = recurring_anchors(docs, anchors_of, scratch)
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.join(recurring, "doc_id")
    schema = f"anchor long, doc_id {doc_id}, start long, last long, segment binary"
    return scratch.store(texts.mapInPandas(cut, schema), "segments", large=True)


def _byte_hashes(data: bytes, width: int, powers: Powers) -> np.ndarray:
    return window_hashes(np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), width, powers)


def _later_occurrences(least: int):
    """For segments of whole anchors: where strings of ``least`` bytes start that occur earlier among them, as runs.

    All suffixes of the segments form one suffix array. Every occurrence of a
    maximal repeat but the earliest is a run of repeated strings.
    """

    def compare(segments: pd.DataFrame) -> pd.DataFrame:
        segments = segments[segments["anchor"].duplicated(keep=False)].sort_values(["doc_id", "start"])
        if segments.empty:
            return pd.DataFrame({"doc_id": [], "first": [], "last": []})
        sizes = segments["segment"].map(len).to_numpy()
        strings, depth = sizes - least + 1, int(sizes.max())
        owner = np.repeat(np.arange(len(segments)), strings)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
        # The byte between segments never occurs in UTF-8, so no repeat reaches beyond its segment.
        data = np.frombuffer(END * depth + b"".join(segment + END * depth for segment in segments["segment"]), np.uint8)
        begins = np.repeat(np.cumsum(sizes + depth) - sizes, strings) + within
        rows = np.lib.stride_tricks.sliding_window_view(data, depth)[begins]
        order = np.argsort(rows.view(f"S{depth}").ravel(), kind="stable")
        common = np.minimum(common_prefixes(rows[order]), (sizes[owner] - within)[order])
        # What precedes a segment is unknown, and counts as different each time.
        before = np.where(within > 0, data[begins - 1].astype(int), -1 - owner)
        repeated = common >= least
        members = repeated | np.append(repeated[1:], False)
        longest = np.zeros(len(owner), int)
        for length, starts in repeat_groups(order[members], common[members], before, least):
            later = starts[starts != starts.min()]
            longest[later] = np.maximum(longest[later], length)
        found = np.flatnonzero(longest)
        first = segments["start"].to_numpy()[owner[found]] + within[found]
        return pd.DataFrame({"doc_id": segments["doc_id"].to_numpy()[owner[found]], "first": first, "last": first + longest[found] - least})

    return compare


def repeated_strings(docs: DataFrame, least: int = MIN_BYTES, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """Where strings of ``least`` bytes start that occurred earlier: doc_id and runs array<struct<first, last>>.

    Earlier means in a document with a smaller doc_id, or before in the same one.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    segments = _segments(docs, least, anchor, scratch)
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    runs_schema = f"doc_id {doc_id}, first long, last long"

    # Equal segments need one comparison; all but the earliest consist of repeated strings.
    distinct = segments.groupBy("anchor", "segment").agg(F.min(F.struct("doc_id", "start")).alias("at"))
    distinct = scratch.store(distinct.select("anchor", "segment", "at.doc_id", "at.start"), "distinct-segments", large=True)
    copies = segments.join(distinct.select("doc_id", "start"), ["doc_id", "start"], "left_anti")
    copies = scratch.store(copies.select("doc_id", F.col("start").alias("first"), "last"), "copies", large=True)
    scratch.drop("segments")

    # Few anchors can be crowded: at most one for each CROWDED_ANCHOR segments.
    crowded = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("segments")).where(F.col("segments") > CROWDED_ANCHOR)
    crowded = F.broadcast(scratch.store(crowded.select("anchor"), "crowded"))
    buckets = distinct.count() // SEGMENTS_AT_ONCE + 1
    compared = distinct.join(crowded, "anchor", "left_anti").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(buckets)).alias("bucket"))
    compared = compared.applyInPandas(_later_occurrences(least), runs_schema)

    strings = distinct.join(crowded, "anchor", "left_semi").select(
        "doc_id", "start", "segment", F.explode(F.sequence(F.lit(0), F.length("segment") - least)).alias("i")
    ).select("doc_id", (F.col("start") + F.col("i")).alias("first"), F.substring("segment", F.col("i") + 1, F.lit(least)).alias("string"))
    earliest = strings.groupBy("string").agg(F.min(F.struct("doc_id", "first")).alias("at")).select("at.*")
    one_by_one = strings.drop("string").join(earliest, ["doc_id", "first"], "left_anti").withColumn("last", F.col("first"))

    runs = copies.union(compared).union(one_by_one.select("doc_id", "first", "last"))
    runs = scratch.store(runs.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs")), "runs", large=True)
    for table in ("distinct-segments", "copies", "recurring-anchors"):
        scratch.drop(table)
    return runs


def remove_repeated_strings(docs: DataFrame, least: int = MIN_BYTES, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """Removes every byte covered by a string of ``least`` bytes that occurred earlier in the corpus.

    Takes documents (doc_id, text) with distinct ids; returns doc_id, n_bytes,
    removed (array of struct start, end, the maximal removed runs) and kept (the
    remaining bytes). Null and empty texts have no bytes. A row that repeats a
    doc_id is cut wherever a string of that id repeats. Rows without a doc_id are
    left out.
    """
    docs = identified_texts(docs)
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"]):
                data = text.encode()
                if runs is None or not len(runs):
                    rows.append((doc, len(data), [], data))
                    continue
                removed, kept, at = [], [], 0
                for first, last in sorted((run["first"], run["last"] + least) for run in runs):
                    first, last = min(first, len(data)), min(last, len(data))
                    if removed and first <= removed[-1]["end"]:
                        removed[-1]["end"] = max(removed[-1]["end"], last)
                    else:
                        removed.append({"start": first, "end": last})
                for span in removed:
                    kept.append(data[at : span["start"]])
                    at = span["end"]
                rows.append((doc, len(data), removed, b"".join([*kept, data[at:]])))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "removed", "kept"])

    joined = docs.join(repeated_strings(docs, least, anchor), "doc_id", "left")
    return joined.mapInPandas(cut, f"doc_id {doc_id}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
