"""Packing of tokenised documents into training sequences of fixed length, with as few sequences as possible.

How many pieces there are of each length is all that the packing needs to
know. A configuration is a multiset of lengths that fits one sequence. The
linear program over configurations asks how often to use each one so that all
pieces are covered. Multiplicative weights solve it: lengths that lag behind
gain weight, and a knapsack over the weights prices the next configuration.
Rounding down keeps whole sequences; best fit places the few pieces left over.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuflow.llm.common import Scratch, identified_texts, number_within

SEQUENCE_TOKENS = 2048
LP_ROUNDS = 20
LEARNING_RATE = 4.0
#: How byte-level BPE vocabularies of this kind split a text before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The fast encoder handles white space recursively and runs out of stack on very long stretches of it.
LONG_SPACE = re.compile(r"\s{10000}")


class TextEncoder:
    """Encodes texts as the byte-level BPE tokenizer of a file does.

    A faster encoder with the same vocabulary takes most texts. Those that name
    a special token or hold a very long stretch of white space go to the
    tokenizer itself.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        byte = byte_level_alphabet()
        ranks = {bytes(map(byte.get, token)): rank for token, rank in vocabulary.items() if all(c in byte for c in token)}
        for token in self.special:
            ranks.pop(token.encode(), None)
        self.bpe = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian 32-bit numbers."""
        if any(token in text for token in self.special) or LONG_SPACE.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.bpe.encode_ordinary(text)
        return np.array(ids, dtype="<u4").tobytes()


def byte_level_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: visible Latin-1 characters stand for themselves, 256 on for the rest."""
    visible = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def token_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """Tokenises documents (doc_id, text), adds ``end_id`` and cuts those longer than ``capacity``.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32 and, if
    asked for, the token ids. All pieces but the first are full. Null and empty
    texts give one piece with the end token alone; rows without a doc_id are left out.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text) + end
                tokens = len(ids) // 4
                first = (tokens - 1) % capacity + 1
                for piece, stop in enumerate(range(first, tokens + 1, capacity)):
                    start = max(0, stop - capacity)
                    own = ids[4 * start : 4 * stop]
                    row = (doc, piece, start, stop - start, zlib.crc32(own))
                    rows.append((*row, np.frombuffer(own, dtype="<i4")) if with_ids else row)
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids)

    return identified_texts(docs).mapInPandas(cut, schema)


def price_configurations(worth: np.ndarray, capacity: int) -> np.ndarray:
    """Knapsack: for every amount of room, the length to place next in its most valuable filling (0 to leave a token free)."""
    best = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        values = worth[1 : room + 1] + best[room - 1 :: -1][:room]
        length = int(values.argmax()) + 1
        if values[length - 1] > best[room - 1]:
            best[room], choice[room] = values[length - 1], length
        else:
            best[room] = best[room - 1]
    return choice


def solve_configurations(counts: np.ndarray, capacity: int, rounds: int = LP_ROUNDS) -> dict[tuple, float]:
    """Solves the linear program: configurations (lengths, longest first) and how often to use each, in fractions.

    Every round covers one more share of each length, by the best-priced
    configuration that contains it. Lengths covered beyond their share lose
    worth, so that later rounds fill up with others.
    """
    present = np.flatnonzero(counts)[::-1].tolist()
    amount = counts.tolist()
    covered = [0.0] * (capacity + 1)
    lengths = np.arange(capacity + 1)
    uses: dict[tuple, float] = defaultdict(float)
    for turn in range(1, rounds + 1):
        ahead = np.array(covered) / np.maximum(counts, 1) - (turn - 1) / rounds
        worth = np.where(counts > 0, lengths * np.exp(-LEARNING_RATE * ahead), -np.inf)
        choice = price_configurations(worth, capacity).tolist()
        for length in present:
            behind = amount[length] * turn / rounds - covered[length]
            if behind <= 0:
                continue
            content, room = [length], capacity - length
            while room:
                if choice[room]:
                    content.append(choice[room])
                room -= choice[room] or 1
            times = behind / content.count(length)
            uses[tuple(sorted(content, reverse=True))] += times
            for n in content:
                covered[n] += times
    return uses


def best_fit(counts: np.ndarray, capacity: int) -> Counter:
    """Places pieces, longest first, each in the sequence that it fills best; equal sequences are handled together."""
    open_by_room: list[Counter] = [Counter() for _ in range(capacity + 1)]
    is_open = np.zeros(capacity + 1, dtype=bool)
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = length + int(is_open[length:].argmax())
            if is_open[room]:
                content, there = open_by_room[room].popitem()
            else:
                room, content, there = capacity, (), -(-left // (capacity // length))
            used = min(left, there)
            if there > used:
                open_by_room[room][content] += there - used
            is_open[room] = bool(open_by_room[room])
            open_by_room[room - length][(*content, length)] += used
            is_open[room - length] = True
            left -= used
    return sum(open_by_room, Counter())


def plan_sequences(counts: np.ndarray, capacity: int) -> Counter:
    """Contents of all sequences (lengths, longest first) and how many have each, for ``counts[n]`` pieces of length n.

    Rounding either fixes full sequences only, or also those with room to spare;
    the second way is tried where the first stays away from the lower bound.
    """
    solution = solve_configurations(counts, capacity)
    plan = round_configurations(solution, counts, capacity, least_fill=capacity)
    if plan.total() > 1.001 * (counts @ np.arange(capacity + 1)) / capacity + 1:
        plan = min(plan, round_configurations(solution, counts, capacity, least_fill=0), key=Counter.total)
    return plan


def round_configurations(solution: dict[tuple, float], counts: np.ndarray, capacity: int, least_fill: int) -> Counter:
    """Whole numbers of the solution's configurations, and best fit for the pieces left over."""
    left = counts.copy()
    plan: Counter = Counter()
    due = 0.0
    for content, times in solution.items():
        if sum(content) < least_fill:
            continue
        # Fractions carry over to the next configuration, so that the whole numbers keep the sum.
        due += times
        each = Counter(content)
        whole = min(int(due), *(int(left[n]) // k for n, k in each.items()))
        if whole:
            plan[content] += whole
            for n, k in each.items():
                left[n] -= whole * k
        due = min(due - whole, 1.0)
    return plan + best_fit(left, capacity)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds sequence_id and offset to pieces (doc_id, piece, length and any other columns), each at most ``capacity`` long.

    The driver sees one count per length. The plan lists runs: so many pieces of
    one length, in their order, go to consecutive sequences at the same offset.
    """
    lengths = dict(pieces.groupBy("length").count().collect())
    counts = np.zeros(capacity + 1, dtype=np.int64)
    counts[list(lengths)] = list(lengths.values())
    first_of_length = np.concatenate([[0], np.cumsum(counts)])
    taken = first_of_length.copy()
    runs, sequences = [], 0
    for content, times in sorted(plan_sequences(counts, capacity).items(), reverse=True):
        offset = 0
        for length in content:
            runs.append((taken[length], sequences, offset))
            taken[length] += times
            offset += length
        sequences += times
    starts, first_sequence, offsets = np.array(sorted(runs), dtype=np.int64).reshape(-1, 3).T

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            position = first_of_length[batch["length"]] + batch.pop("_rank").to_numpy()
            run = np.searchsorted(starts, position, side="right") - 1
            yield batch.assign(sequence_id=first_sequence[run] + position - starts[run], offset=offsets[run])

    ranked = number_within(pieces, ["length"], ["doc_id", "piece"], "_rank").select(*pieces.columns, "_rank")
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]
    return ranked.mapInPandas(place, ", ".join([*columns, "sequence_id long", "`offset` long"]))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenises and packs documents (doc_id, text): one row per piece with its place in a sequence.

    Columns: those of :func:`token_pieces`, then sequence_id and offset. Rows that
    repeat an id are packed like any other; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    return pack_pieces(scratch.store(token_pieces(docs, tokenizer_file, 0, capacity, with_ids), "pieces"), capacity)
