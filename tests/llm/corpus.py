"""Small corpora made up for the tests: plain texts with copies, edits, shared passages and odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def texts(seed: int = 7) -> list[str | None]:
    """Texts with exact copies, near copies, a passage shared by many, and empty, blank, short and null ones."""
    rng = random.Random(seed)
    base = [words(rng, rng.choice([3, 20, 60, 150, 300])) for _ in range(25)]
    shared = words(rng, 50)
    out = [" ".join(b) for b in base]
    for b in base[:12]:
        for edits in (0, 1, 3, 8):
            copy = list(b)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(99)}"
            out.append("\n".join([" ".join(copy[:10]), "\t".join(copy[10:])]))
    out += [" ".join(words(rng, 30) + shared + words(rng, 40)) for _ in range(12)]
    out += [" ".join(shared + shared), "", "  \n\t ", None, "one", "One", "two words", "é" * 130, "é" * 130 + "z", "a" * 400, " ".join(["nb"] * 60)]
    rng.shuffle(out)
    return out


def documents(spark, rows=None):
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in enumerate(rows)], SCHEMA).repartition(5)
