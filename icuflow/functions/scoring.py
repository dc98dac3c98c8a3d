"""Organ-score lab items and their 0-4 score bands.

The score is a partial SOFA score over four lab components. Each band
includes its lower bound and excludes its upper bound. Values are graded as
they are stored; units are never converted. Spark orders NaN above every
number, so a NaN value takes the worst renal and liver band and the best
platelet and PaO2 band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RENAL = "renal_creatinine"
LIVER = "liver_bilirubin"
COAG = "coag_platelets"
RESP = "resp_pao2"

# Lab item ids graded by the score, per component: creatinine, bilirubin,
# platelets and arterial pO2.
SOFA_ITEMS: dict[str, tuple[int, ...]] = {
    RENAL: (50912, 52546),
    LIVER: (50885, 53089),
    COAG: (51265, 53189),
    RESP: (50821, 52042),
}

# Band edges per component. For renal and liver a value at or above the
# i-th edge scores at least i + 1 (higher is worse); for coag and resp a
# value below the i-th edge scores at least i + 1 (lower is worse).
RENAL_EDGES = (1.2, 2.0, 3.5, 5.0)
LIVER_EDGES = (1.2, 2.0, 6.0, 12.0)
COAG_EDGES = (150.0, 100.0, 50.0, 20.0)
RESP_EDGES = (400.0, 300.0, 200.0, 100.0)

# Output column of each component in the per-admission pivot.
COMPONENT_COLUMNS: dict[str, str] = {
    RENAL: "renal_score",
    LIVER: "liver_score",
    COAG: "coag_score",
    RESP: "resp_score",
}


def sofa_item_ids() -> list[int]:
    """All graded lab item ids, in component order."""
    return [item for items in SOFA_ITEMS.values() for item in items]


def component_label(itemid: Column) -> Column:
    """Organ component of a lab item id, or null for any other item."""
    expr = None
    for component, items in SOFA_ITEMS.items():
        cond = itemid.isin(*items)
        expr = F.when(cond, F.lit(component)) if expr is None else expr.when(cond, F.lit(component))
    return expr


def _rising(value: Column, edges: tuple[float, ...]) -> Column:
    score = F.lit(0)
    for edge in edges:
        score = score + (value >= F.lit(edge)).cast("int")
    return score


def _falling(value: Column, edges: tuple[float, ...]) -> Column:
    score = F.lit(0)
    for edge in edges:
        score = score + (value < F.lit(edge)).cast("int")
    return score


def renal_score(value: Column) -> Column:
    """Creatinine band: <1.2 is 0, [1.2,2) 1, [2,3.5) 2, [3.5,5) 3, >=5 is 4."""
    return _rising(value, RENAL_EDGES)


def liver_score(value: Column) -> Column:
    """Bilirubin band: <1.2 is 0, [1.2,2) 1, [2,6) 2, [6,12) 3, >=12 is 4."""
    return _rising(value, LIVER_EDGES)


def coag_score(value: Column) -> Column:
    """Platelet band: >=150 is 0, [100,150) 1, [50,100) 2, [20,50) 3, <20 is 4."""
    return _falling(value, COAG_EDGES)


def resp_score(value: Column) -> Column:
    """PaO2 band: >=400 is 0, [300,400) 1, [200,300) 2, [100,200) 3, <100 is 4."""
    return _falling(value, RESP_EDGES)


def sofa_score(component: Column, value: Column) -> Column:
    """Score of one lab by its component; null for an unknown component or value."""
    return (
        F.when(component == RENAL, renal_score(value))
        .when(component == LIVER, liver_score(value))
        .when(component == COAG, coag_score(value))
        .when(component == RESP, resp_score(value))
        .cast("int")
    )
