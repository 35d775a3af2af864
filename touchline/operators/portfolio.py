"""The set of teams to sponsor within a budget that earns most in a season.

Choosing it is a knapsack problem.  The result is within one per cent of the best:
candidates that a cheaper one with nearly the same profit replaces are left out while
they are spread over tasks, and what the budget leaves of a season is solved together.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.merge import materialised

SAME_PROFIT = 0.001  # profits this close count as equal when candidates are left out
GAP = 0.003  # twice this share of the profit may be lost in the final choice


def affordable(candidates: DataFrame, budget: Decimal) -> DataFrame:
    """Candidates without those that no good portfolio needs.

    Of teams with nearly the same profit a portfolio can always take the cheapest
    ones, so those whose running cost passes the budget are left out.  How many stay
    depends on the budget and the price of a deal, not on the number of candidates.
    """
    level = F.floor(F.log(F.col("net_profit").cast("double")) / float(np.log1p(SAME_PROFIT)))
    cheapest = Window.partitionBy("season", "level").orderBy("investment", "team").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = candidates.withColumn("level", level).withColumn("running", F.sum("investment").over(cheapest))
    return running.filter(F.col("running") <= budget).drop("level", "running")


def best_set(cost: np.ndarray, profit: np.ndarray, budget: int) -> np.ndarray:
    """Which items to take: a mask whose profit is at least ``1 - 2 * GAP`` of the best.

    Items are taken by profit per cost while they fit.  Unless that is good enough
    already, the least cost of every total profit of the large items is found, and
    small items fill what the budget leaves; one of them at most is missed.
    """
    order = np.argsort(-profit / np.maximum(cost, 1e-9), kind="stable")
    taken, left, bound = np.zeros(len(cost), bool), budget, None
    for i in order:
        if cost[i] <= left:
            taken[i], left = True, left - cost[i]
        elif bound is None:  # part of the first item that doesn't fit: no set earns more
            bound = profit[taken].sum() + profit[i] * left / cost[i]
    if bound is None or profit[taken].sum() >= (1 - GAP) * bound:
        return taken
    floor = max(profit[taken].sum(), profit.max())  # at least half the bound
    unit = GAP * GAP * floor
    large = np.flatnonzero(profit > GAP * floor)
    small = order[profit[order] <= GAP * floor]
    steps = (profit[large] / unit).astype(int)
    least = np.full(int(bound / unit) + 1, budget + 1, dtype=np.int64)
    least[0] = 0
    used = []
    for i, step in zip(large, steps):
        dearer = least[: len(least) - step] + cost[i]
        better = dearer < least[step:]
        least[step:][better] = dearer[better]
        used.append(np.packbits(better))
    filled = np.searchsorted(np.cumsum(cost[small]), budget - least, side="right")
    total = np.arange(len(least)) * unit + np.concatenate([[0.0], np.cumsum(profit[small])])[filled]
    at = int(np.argmax(np.where(least <= budget, total, -1.0)))
    found = np.zeros(len(cost), bool)
    found[small[: filled[at]]] = True
    for i, step, bits in zip(large[::-1], steps[::-1], used[::-1]):
        if at >= step and bits[(at - step) // 8] >> (7 - (at - step) % 8) & 1:
            found[i], at = True, at - step
    return found if profit[found].sum() > profit[taken].sum() else taken


def sponsor_portfolio(returns: DataFrame, leagues: DataFrame, budget: Decimal, max_rank: int) -> DataFrame:
    """Per season the teams to sponsor, with their total cost and net profit.  Candidates
    finished in the top ``max_rank`` of their own league with a profit."""
    top = leagues.filter(F.col("league_rank") <= max_rank).select("season", "team")
    worthwhile = returns.filter(F.col("investment").between(0, budget) & (F.col("net_profit") > 0))
    candidates = materialised(worthwhile.join(top, ["season", "team"]).select("season", "team", "investment", "net_profit"))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        cents = rows["investment"].map(lambda amount: int(amount * 100)).to_numpy(np.int64)
        return rows[best_set(cents, rows["net_profit"].astype(float).to_numpy(), int(budget * 100))]

    chosen = affordable(candidates, budget).groupBy("season").applyInPandas(choose, candidates.schema)
    sums = [F.sum(c).cast("decimal(38,2)").alias(f"total_{c}") for c in ("investment", "net_profit")]
    sets = chosen.groupBy("season").agg(F.sort_array(F.collect_list("team")).alias("teams"), *sums)
    counts = candidates.groupBy("season").agg(F.count("*").alias("n_candidates"))
    return counts.join(sets, "season").select("season", "n_candidates", "teams", "total_investment", "total_net_profit")
