"""Toxicity scores from a learned, weighted lexicon.

Texts are folded first: lower case, look-alike letters of other alphabets and
digits or signs used as letters become plain Latin letters. An Aho-Corasick
automaton then finds lexicon entries at word starts. Exception phrases cover
the entries inside them. The summed weights, normalised by text length, give
the score through a fitted logistic curve.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuflow.llm.common import identified_texts

#: Cyrillic and Greek letters, digits and signs, each above the Latin letter it stands for.
LOOKALIKES = "авеіјкмнорѕтухɑεικνορτυχ0134578@$"
LATIN_LIKE = "abeijkmhopstyxaeikvoptuxoieastbas"
FOLD = str.maketrans(LOOKALIKES, LATIN_LIKE)

#: Labelled documents used for learning, at most; chosen by a hash of their id.
TRAINING_DOCUMENTS = 40_000
STEM_LENGTHS = (4, 5, 6)
#: An entry occurs in at least so many toxic training documents, and so many times as often there (in logs) as elsewhere.
MIN_TOXIC_DOCUMENTS = 5
MIN_LOG_ODDS = 3.0
LEXICON_ENTRIES = 50_000
#: Harmless phrases that contain words otherwise used as insults.
EXCEPTION_PHRASES = ("trash can", "trash bin", "clown fish", "idiot proof", "sore loser board", "pond scum")
WORDS = re.compile(r"[^\W_]+")


def fold(text: str) -> str:
    return text.lower().translate(FOLD)


def entries_of(text: str) -> set[str]:
    """Possible lexicon entries: the distinct words (ending in a space) and word stems of a folded text."""
    words = set(WORDS.findall(text))
    return {word + " " for word in words} | {word[:n] for n in STEM_LENGTHS for word in words if len(word) > n}


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    slope: float
    intercept: float
    exceptions: tuple[str, ...] = EXCEPTION_PHRASES

    def score(self, strength: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * strength + self.intercept, -50, 50)))


class LexiconMatcher:
    """Sums the weights of lexicon entries in a text, each word at its heaviest entry."""

    def __init__(self, weights: dict[str, float], exceptions: tuple[str, ...] = EXCEPTION_PHRASES):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for entry, weight in weights.items():
            word = entry.rstrip(" ")
            stem, whole = self.automaton.get(word, (0, 0.0, 0.0, False))[1:3]
            own = (stem, max(whole, weight)) if word != entry else (max(stem, weight), whole)
            self.automaton.add_word(word, (len(word), *own, False))
        for phrase in exceptions:
            self.automaton.add_word(phrase, (len(phrase), 0.0, 0.0, True))
        self.automaton.make_automaton()

    def strength(self, text: str | None) -> float:
        """Weight sum over the square root of the text's length, on a log scale; 0 for empty texts."""
        if not text or not len(self.automaton):
            return 0.0
        folded = fold(text)
        at: dict[int, float] = {}
        covered = []
        for last, (size, stem, whole, excepted) in self.automaton.iter(folded):
            start, after = last + 1 - size, last + 1
            if start and folded[start - 1].isalnum():
                continue
            ends = after == len(folded) or not folded[after].isalnum()
            if excepted:
                covered += [(start, after)] if ends else []
            elif weight := max(stem if not ends else 0.0, whole if ends else 0.0):
                at[start] = max(at.get(start, 0.0), weight)
        total = sum(w for start, w in at.items() if not any(a <= start < b for a, b in covered))
        return float(np.log1p(100 * total / np.sqrt(len(folded))))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS, lexicon_entries: int = LEXICON_ENTRIES
) -> ToxicityModel:
    """Learns the lexicon and the score curve from labelled documents (doc_id, text) and labels (doc_id, toxic).

    At most ``training_documents`` labels are used, and the lexicon keeps the
    ``lexicon_entries`` most telling entries, which bounds what is sent to the
    executors. Null labels are ignored. Without any toxic example the
    lexicon is empty and every text gets the same low score.
    """
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(training_documents)
    labelled = identified_texts(docs).join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic, clean = Counter({"": 0}), Counter({"": 0})
            for text, label in zip(batch["text"], batch["toxic"]):
                (toxic if label else clean).update(entries_of(fold(text)) | {""})
            entries = list(toxic | clean | Counter({"": 1}))
            yield pd.DataFrame({"entry": entries, "toxic": [toxic[e] for e in entries], "clean": [clean[e] for e in entries]})

    counts = labelled.mapInPandas(count, "entry string, toxic long, clean long").groupBy("entry")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = counts.where((F.col("toxic") >= MIN_TOXIC_DOCUMENTS) | (F.col("entry") == ""))
    # The empty entry occurs in every document, so its counts are those of the documents.
    totals = F.max(F.when(F.col("entry") == "", F.struct("toxic", "clean")))
    total = counts.agg(totals.alias("all")).first()["all"] or {"toxic": 0, "clean": 0}
    log_odds = F.log((F.col("toxic") + 0.5) / (total["toxic"] + 1)) - F.log((F.col("clean") + 0.5) / (total["clean"] + 1))
    chosen_entries = counts.where(F.col("entry") != "").select("entry", log_odds.alias("weight"))
    chosen_entries = chosen_entries.where(F.col("weight") >= MIN_LOG_ODDS).orderBy(F.desc("weight"), "entry")
    weights = dict(map(tuple, chosen_entries.limit(lexicon_entries).collect()))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = LexiconMatcher(weights)
        for batch in batches:
            yield pd.DataFrame({"strength": batch["text"].map(matcher.strength), "toxic": batch["toxic"].astype(float)})

    seen = labelled.mapInPandas(measure, "strength double, toxic double").toPandas()
    return ToxicityModel(weights, *fit_curve(seen["strength"].to_numpy(float), seen["toxic"].to_numpy(float)))


def fit_curve(strength: np.ndarray, toxic: np.ndarray, steps: int = 25, penalty: float = 1e-2) -> tuple[float, float]:
    """Slope and intercept of the logistic curve, by Newton's method with a small penalty that keeps them finite."""
    if not toxic.any():
        return 0.0, -10.0
    x = np.column_stack([strength, np.ones_like(strength)])
    beta = np.array([0.0, -1.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (toxic - p) - penalty * beta
        beta = beta + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(2), gradient)
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Scores every row of documents (doc_id, text): doc_id and score from 0 to 1.

    Null, empty and wordless texts get the score of a text without any lexicon
    entry. Repeated rows are scored alike. Rows without a doc_id are left out; other
    columns are ignored.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = LexiconMatcher(model.weights, model.exceptions)
        for batch in batches:
            strength = batch["text"].map(matcher.strength).to_numpy(dtype=float)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(strength)})

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return identified_texts(docs).mapInPandas(score, f"doc_id {doc_id}, score double")
