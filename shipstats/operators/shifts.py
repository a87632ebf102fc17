"""Dates on which a lane's mean delay shifted."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipstats.functions.expressions import delay_days
from shipstats.functions.smalltables import materialize_small
from shipstats.operators.metrics import delivered
from shipstats.schema import LANE


def split_into_runs(counts: np.ndarray, sums: np.ndarray, penalty: float, slack: float = 0.0) -> list[int]:
    """Where to cut a sequence of days so that squared distances from each run's mean, plus ``penalty`` a cut, are least.

    ``counts`` and ``sums`` hold the values of each day.  Returns the first day of every
    run but the first.  Totals within ``slack`` are equal: then fewer cuts win, then earlier ones.
    """
    days = len(counts)
    n, s = (np.concatenate(([0.0], np.cumsum(a, dtype=float))) for a in (counts, sums))
    # the best split of the days from each day on: its total (without the squares, which no cut changes), cuts and next cut
    total, cuts, following = np.zeros(days + 1), np.zeros(days + 1, int), np.full(days + 1, days)
    for day in range(days - 1, -1, -1):
        totals = total[day + 1:] - (s[day + 1:] - s[day]) ** 2 / (n[day + 1:] - n[day])
        totals[:-1] += penalty
        more = cuts[day + 1:] + 1
        more[-1] = 0
        best = np.flatnonzero(totals <= totals.min() + slack)
        k = best[np.argmin(more[best])]
        total[day], cuts[day], following[day] = totals[k], more[k], day + 1 + k
    found = []
    day = following[0] if days else 0
    while day < days:
        found.append(int(day))
        day = following[day]
    return found


def delay_change_points(df: DataFrame, strength: float = 3.0) -> DataFrame:
    """Each date on which a lane's mean delay shifted for good, with deliveries and mean delay of the runs before and after it.

    A lane's deliveries, by order date, are split into runs of steady delay.  The split has
    the least squared distance from the runs' means plus a price for every change, which is
    ``strength`` * ln(all deliveries) * variance within lanes, so that chance alone makes none.
    Deliveries are summed per lane and date first; a lane is then no longer than its calendar.
    """
    delay = delay_days().cast("long")
    days = materialize_small(delivered(df).groupBy(*LANE, "order_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(delay).alias("delay"), F.sum(delay * delay).alias("squares")))
    lanes = days.groupBy(*LANE).agg(*(F.sum(c).alias(c) for c in ("n", "delay", "squares")))
    spread = F.col("squares") - F.col("delay").cast("double") * F.col("delay") / F.col("n")
    orders, squares = lanes.agg(F.sum("n"), F.sum(spread)).first()
    penalty = strength * math.log(orders) * max(squares, 0.0) / orders if orders else 0.0

    def changes(lane: pd.DataFrame) -> pd.DataFrame:
        lane = lane.sort_values("order_date", ignore_index=True)
        n, total = lane["n"].to_numpy(), lane["delay"].to_numpy()
        middle = int(total.sum()) // int(n.sum())  # distances from a whole number near the mean keep sums small and exact
        away = total - middle * n
        size = float((lane["squares"] - 2 * middle * lane["delay"] + middle * middle * lane["n"]).sum())
        cuts = split_into_runs(n, away, penalty, slack=1e-12 * size)
        edges = [0, *cuts, len(lane)]
        runs = [(int(n[a:b].sum()), int(total[a:b].sum())) for a, b in zip(edges, edges[1:], strict=False)]
        rows = [(*lane.loc[cut, [*LANE, "order_date"]], n0, t0 / n0, n1, t1 / n1) for cut, (n0, t0), (n1, t1) in zip(cuts, runs, runs[1:], strict=False)]
        return pd.DataFrame(rows, columns=[*LANE, "change_date", "orders_before", "mean_before", "orders_after", "mean_after"])

    return days.groupBy(*LANE).applyInPandas(changes, (
        "origin_region string, destination_region string, change_date date, "
        "orders_before long, mean_before double, orders_after long, mean_after double"))
