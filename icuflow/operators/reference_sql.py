"""Reference SQL of the pipeline's tables, as an independent statement of each answer.

Each ``.sql`` file beside the operator modules defines one derived table as a SELECT over raw tables
and other derived tables, referenced by name. :func:`oracle_query` chains a
table's definition with every definition it depends on into one statement
(a WITH clause), which any SQL engine with the raw tables registered under
their own names can run. The tests compare each job with its statement.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib import resources

RAW = {
    "patients",
    "admissions",
    "icustays",
    "diagnoses_icd",
    "d_icd_diagnoses",
    "labevents",
    "d_labitems",
    "d_items",
    "lab_file_drops",
}


@lru_cache(maxsize=None)
def definitions() -> dict[str, str]:
    """Table name -> SELECT text, from the ``.sql`` files of the operators package."""
    out = {}
    for entry in resources.files("icuflow.operators").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text().strip().rstrip(";")
    return out


def _dependencies(name: str, defs: dict[str, str]) -> list[str]:
    words = set(re.findall(r"[a-z_][a-z0-9_]*", defs[name]))
    return sorted(w for w in words if w in defs and w != name)


def oracle_query(name: str) -> str:
    """One statement computing ``name`` from the raw tables."""
    defs = definitions()
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _dependencies(n, defs):
            if dep not in order:
                visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{defs[n]}\n)" for n in order[:-1]]
    body = defs[name]
    return f"WITH {', '.join(ctes)}\n{body}" if ctes else body


def oracle_queries() -> dict[str, str]:
    """Statements of every defined table, keyed by table name."""
    return {name: oracle_query(name) for name in definitions() if not name.startswith("_")}
