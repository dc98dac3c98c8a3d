"""Removal of word passages that occur more than once in a corpus.

Anchors (short phrases that equal passages always select alike) that recur
mark where repetition is possible. The recurring phrases are compiled into
Aho-Corasick automata, one for each batch of documents and holding only that
batch's phrases, so that no automaton grows with the corpus. Streaming the
batch through its automaton locates every occurrence. The windows around them
are then compared across the corpus, and those that repeat are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuflow.llm.common import Scratch, identified_texts
from icuflow.llm.rolling import Powers, anchor_of_windows, recurring_anchors, window_hashes, word_hashes

WINDOW_WORDS = 35
PHRASE_WORDS = 12
#: Multiplier and seed of a second hash: windows are equal if both agree.
OTHER_MULTIPLIER = 0xD6E8FEB86659FD93
#: Documents whose windows are held in memory together.
DOCUMENTS_AT_ONCE = 500


def words_of(text: str) -> list[bytes]:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return text.encode().split()


class PhraseLocator:
    """Locates the recurring phrases of a batch of documents, wherever in the batch they occur."""

    def __init__(self, window: int, phrase: int):
        self.window, self.phrase = window, phrase
        self.powers = Powers()

    def anchors(self, text: str) -> np.ndarray:
        values = window_hashes(word_hashes(text.encode()), self.phrase, self.powers)
        return values[np.unique(anchor_of_windows(values, self.window - self.phrase + 1))]

    def compile(self, texts: list[list[bytes]], recurring: list[np.ndarray]):
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for words, own in zip(texts, recurring):
            values = window_hashes(word_hashes(b" ".join(words)), self.phrase, self.powers)
            places = np.unique(anchor_of_windows(values, self.window - self.phrase + 1))
            for at in places[np.isin(values[places], own.view(np.uint64))].tolist():
                automaton.add_word(self._joined(words[at : at + self.phrase]), True)
        automaton.make_automaton()
        return automaton

    def candidate_windows(self, automaton, words: list[bytes]) -> np.ndarray:
        """Starts of the windows that hold a recurring phrase."""
        if len(words) < self.window:
            return np.zeros(0, np.int64)
        text = self._joined(words)
        ends = np.fromiter((end for end, _ in automaton.iter(text)), np.int64)
        # A phrase ends at a word's closing space, so its last word is counted from the spaces' positions.
        spaces = np.cumsum([len(word) + 1 for word in words])
        last = np.searchsorted(spaces, ends)
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, np.maximum(0, last - self.window + 1), 1)
        np.add.at(change, np.maximum(0, last - self.phrase + 2), -1)
        return np.flatnonzero(np.cumsum(change)[: len(words) - self.window + 1] > 0)

    @staticmethod
    def _joined(words: list[bytes]) -> str:
        """One character per byte, so that positions follow from the words' lengths."""
        return " " + b" ".join(words).decode("latin-1") + " "


def repeated_windows(docs: DataFrame, scratch: Scratch, window: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS) -> DataFrame:
    """Windows of ``window`` consecutive words that occur more than once: doc_id and starts array<int>."""
    recurring = recurring_anchors(docs, lambda: PhraseLocator(window, phrase).anchors, scratch)
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        locator, other = PhraseLocator(window, phrase), Powers(OTHER_MULTIPLIER)
        for batch in batches:
            texts = [words_of(text) for text in batch["text"]]
            automaton = locator.compile(texts, list(batch["anchors"]))
            for few in range(0, len(texts), DOCUMENTS_AT_ONCE):
                content, check, start = [], [], []
                for words in texts[few : few + DOCUMENTS_AT_ONCE]:
                    start.append(locator.candidate_windows(automaton, words))
                    joined = b" ".join(words)
                    content.append(window_hashes(word_hashes(joined), window, locator.powers)[start[-1]])
                    check.append(window_hashes(word_hashes(joined, OTHER_MULTIPLIER), window, other)[start[-1]])
                yield pd.DataFrame(
                    {
                        "content": np.concatenate(content).view(np.int64),
                        "check": np.concatenate(check).view(np.int64),
                        "doc_id": np.repeat(batch["doc_id"][few : few + DOCUMENTS_AT_ONCE].to_numpy(), [len(s) for s in start]),
                        "start": np.concatenate(start).astype(np.int32),
                    }
                )

    located = docs.join(recurring, "doc_id").mapInPandas(
        locate, f"content long, check long, doc_id {doc_id}, start int"
    )
    located = scratch.store(located, "located", large=True)
    repeated = located.groupBy("content", "check").count().where("count > 1").select("content", "check")
    repeated = scratch.store(repeated, "repeated", large=True)
    starts = located.join(repeated, ["content", "check"]).groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    starts = scratch.store(starts, "repeated-windows", large=True)
    scratch.drop("located")
    return starts


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS) -> DataFrame:
    """Removes every word that lies in a ``window``-word passage occurring anywhere else in the corpus.

    Takes documents (doc_id, text) with distinct ids; returns doc_id, n_words,
    n_removed and kept (the kept words joined by single spaces). All copies of a
    passage go, the first one too. Null and empty texts have no words. A row that
    repeats a doc_id is cut wherever a passage of that id repeats. Rows without
    a doc_id are left out.
    """
    docs = identified_texts(docs)
    starts = repeated_windows(docs, Scratch(docs.sparkSession, "passages"), window, phrase)
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, found in zip(batch["doc_id"], batch["text"], batch["starts"]):
                words = words_of(text)
                kept = words
                if found is not None:
                    found = found[found <= len(words) - window]
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, found, 1)
                    np.add.at(change, found + window, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
                rows.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"])

    joined = docs.join(starts, "doc_id", "left")
    return joined.mapInPandas(cut, f"doc_id {doc_id}, n_words long, n_removed long, kept string")
