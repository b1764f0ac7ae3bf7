"""The study's visit calendar: months from baseline for each scheduled visit code."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def visit_schedule() -> dict[str, int]:
    """Visit code to months from baseline.

    Screening is 3 months before baseline; V01..V04 follow every 3 months,
    V05..V12 every 6 months from 18, V13..V21 every 12 months from 72; the
    remote visits R01, R04, R06, R08, R10 fall at 6, 18, 30, 42, 54 and
    R12..R20 every 12 months from 66.
    """
    schedule = {"SC": -3, "BL": 0}
    schedule.update({f"V{i:02d}": 3 * i for i in range(1, 5)})
    schedule.update({f"V{i:02d}": 18 + 6 * (i - 5) for i in range(5, 13)})
    schedule.update({f"V{i:02d}": 72 + 12 * (i - 13) for i in range(13, 22)})
    schedule.update({"R01": 6, "R04": 18, "R06": 30, "R08": 42, "R10": 54})
    schedule.update({f"R{i:02d}": 66 + 12 * (i - 12) for i in range(12, 21)})
    return schedule


def visit_order() -> list[str]:
    """Clinic visits in calendar order: SC, BL, then V01..V21."""
    return ["SC", "BL"] + [f"V{i:02d}" for i in range(1, 22)]


def lookup(mapping: dict, key) -> Column:
    """Look a column up in a literal map; unknown or null keys give null."""
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    k = col_of(key)
    return F.when(k.isNotNull(), F.try_element_at(m, k))


def months_from_baseline(visit) -> Column:
    return lookup(visit_schedule(), visit).cast("bigint")


def visit_rank(visit, order=None) -> Column:
    """1-based position of the visit in ``order``; null when unlisted."""
    order = order or visit_order()
    return lookup({v: i + 1 for i, v in enumerate(order)}, visit).cast("bigint")
