"""Team strengths from whom each team beat, not only from how often it won.

A team of strength s beats one of strength t with chance s / (s + t).  The strengths
that explain a season's results best, with one win and one loss against a team of
strength 1 added for everyone, are the only solution of one equation for each team.
Newton's method finds their logarithms.  The linear system of each step is solved by
conjugate gradients.

A season's teams are dealt into parts of bounded size, and a part keeps the pairings
of its teams from the first step to the last.  Steps only pass on one number for each
team, once to every other part that has an opponent of it.  If every season fits
into one part, each is solved where it lies, without any exchange.

Each row of these systems outweighs its other entries by the weight of the added
matches.  The largest ratio of what is left of an equation to that weight therefore
bounds the error of every strength, also where few matches link large groups.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.merge import materialised
from touchline.session import shared_root

ACCURACY = 4e-4  # of the logarithms of strengths
STEP_ACCURACY = 0.05  # of each Newton step, relative to the error before it
PART = 1_000_000  # matches of a season's teams for each part
STRENGTHS = "season string, team string, played bigint, points bigint, strength double"

LASTING = {"names", "team", "played", "opponent", "shared", "points", "won"}  # what steps leave as it is

Sums = dict[str, float]


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _slope(x: np.ndarray) -> np.ndarray:
    return _chance(x) * _chance(-x)


def _numbered(names: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The different names in order, and the place of each given name among them."""
    found = names.combine_chunks().dictionary_encode()
    order = pc.sort_indices(found.dictionary).to_numpy()
    place = np.empty(len(order), dtype=np.int32)
    place[order] = np.arange(len(order))
    return found.dictionary.take(pa.array(order)), place[found.indices.to_numpy()]


class Part:
    """Teams of one season with all their pairings.

    Two parts order the teams they share pairings of by name, so the numbers that one
    sends are in the order in which the other expects them.
    """

    def __init__(self, state: dict):
        self.__dict__.update(state)

    @classmethod
    def of(cls, met: pa.Table) -> Part:
        self = cls({})
        self.names, self.team = _numbered(met["team"])
        self.played = met["n"].to_numpy().astype(np.int32)
        self.opponent = np.empty(len(self.team), dtype=np.int32)
        theirs, known = met["their_part"].to_numpy(), 0
        self.shared = {}  # by part: the teams that have an opponent there
        for part in np.unique(theirs).tolist():
            here = np.flatnonzero(theirs == part)
            opponents, place = _numbered(met["opponent"].take(pa.array(here)))
            self.opponent[here] = known + place
            known += len(opponents)
            self.shared[part] = np.unique(self.team[here])
        wins, draws = self._summed(met["wins"].to_numpy()), self._summed(met["draws"].to_numpy())
        self.points = 3 * wins + draws
        self.won = wins + draws / 2 + 1
        # where everyone has met opponents of strength 1 the first guess is the solution
        self.log = np.log(self.won / (self._summed(self.played) + 2 - self.won))
        self.step = self.way = self.image = self.rest = np.zeros(len(self.names))
        self.diagonal = np.ones(len(self.names))
        self.log_there = np.zeros(known)
        return self

    def _summed(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.team, values, len(self.names))

    def move(self, newton: bool, far: float, turn: float) -> None:
        """Go `far` along the last Newton step, or along the last direction within a
        step and choose the next one."""
        if newton:
            self.log = self.log + far * self.step
        else:
            self.step = self.step + far * self.way
            self.rest = self.rest - far * self.image
            self.way = self.rest / self.diagonal + turn * self.way

    def sent(self, newton: bool) -> dict[int, np.ndarray]:
        values = self.log if newton else self.way
        return {part: values[teams] for part, teams in self.shared.items()}

    def meet(self, newton: bool, received: dict[int, np.ndarray]) -> Sums:
        """Set up the next linear system, or apply it to the direction."""
        there = np.concatenate([received[part] for part in self.shared])
        if newton:
            self.log_there = there
        chance = _chance(self.log[self.team] - self.log_there[self.opponent])
        weight = self.played * chance * (1 - chance)
        slack = 2 * _slope(self.log)
        if newton:
            self.rest = self.won - 2 * _chance(self.log) - self._summed(self.played * chance)
            self.diagonal = self._summed(weight) + slack
            self.step = self.way = self.image = np.zeros(len(self.names))
        else:
            self.image = self.diagonal * self.way - self._summed(weight * there[self.opponent])
        return {
            "error": float(np.max(np.abs(self.rest) / slack)),
            "longest": float(np.max(np.abs(self.step))),
            "power": float(np.sum(self.rest**2 / self.diagonal)),
            "along": float(np.sum(self.way * self.image)),
            "cross": float(np.sum(self.rest * self.image / self.diagonal)),
            "square": float(np.sum(self.image**2 / self.diagonal)),
        }

    def strengths(self, season: str) -> pa.RecordBatch:
        played, points = self._summed(self.played).astype(np.int64), self.points.astype(np.int64)
        columns = [pa.array([season] * len(played), pa.string()), self.names.cast(pa.string()), played, points, np.exp(self.log)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["season", "team", "played", "points", "strength"])


def _joined(a: Sums, b: Sums) -> Sums:
    return {k: max(a[k], b[k]) if k in ("error", "longest") else a[k] + b[k] for k in a}


def _solve(advance: Callable[[bool, float, float], Sums]) -> None:
    """Newton's method; ``advance`` moves all parts, lets them meet, and joins their sums."""
    error = advance(True, 0.0, 0.0)["error"]
    while error > ACCURACY:
        goal = max(STEP_ACCURACY * min(error, 1.0), ACCURACY / 4)
        now = advance(False, 0.0, 0.0)
        while now["error"] > goal and now["along"] > 0:
            far = now["power"] / now["along"]
            turn = max(0.0, 1 + (far * far * now["square"] - 2 * far * now["cross"]) / now["power"])
            now = advance(False, far, turn)
        # Shortened by how far two teams may move apart, no step can overshoot.
        span = 2 * now["longest"]
        error = advance(True, math.log1p(span) / span, 0.0)["error"]


def _solved_alone(key: tuple, met: pa.Table) -> pa.Table:
    part = Part.of(met)

    def advance(newton: bool, far: float, turn: float) -> Sums:
        part.move(newton, far, turn)
        return part.meet(newton, part.sent(newton))

    _solve(advance)
    return pa.Table.from_batches([part.strengths(key[0].as_py())])


def _solved_together(spark: SparkSession, parts: RDD, n: int) -> DataFrame:
    """The strengths of ``parts``, ((season, part), state), dealt into ``n`` partitions."""

    def place(key: tuple[str, int]) -> int:
        return zlib.crc32(repr(key).encode())

    def gathered(items: Iterator) -> Iterator:
        """Each part with what the others sent it."""
        states, received = {}, {}
        for key, value in items:
            if isinstance(value, dict):
                states.setdefault(key, {}).update(value)
            else:
                received.setdefault(key, {})[value[0]] = value[1]
        for key, state in states.items():
            yield key, Part(state), received.pop(key, {})

    def advance(newton: bool, far: float, turn: float) -> Sums:
        nonlocal now

        def send(items: Iterator) -> Iterator:
            for (season, number), part, _ in gathered(items):
                part.move(newton, far, turn)
                for to, values in part.sent(newton).items():
                    yield (season, to), (number, values)

        def meet(items: Iterator) -> Iterator:
            for key, part, received in gathered(items):
                part.move(newton, far, turn)
                part.sums = part.meet(newton, received)
                yield key, {k: v for k, v in vars(part).items() if k not in LASTING}

        before, whole = now, lasting.union(now)
        letters = whole.mapPartitions(send).partitionBy(n, place)
        now = whole.union(letters).mapPartitions(meet, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
        if newton:
            now.checkpoint()  # or every task would carry all steps before it
        sums = now.map(lambda item: item[1]["sums"]).reduce(_joined)
        before.unpersist()
        return sums

    shared_root(spark)
    # Passed through Python once, rows have the format of later steps and need no new pickling.
    lasting = parts.partitionBy(n, place).mapValues(lambda state: state).persist(StorageLevel.MEMORY_AND_DISK)
    now = lasting.mapValues(lambda state: {k: v for k, v in state.items() if k not in LASTING})
    _solve(advance)
    rows = lasting.union(now).mapPartitions(lambda items: (tuple(r.values()) for key, part, _ in gathered(items) for r in part.strengths(key[0]).to_pylist()))
    strengths = materialised(spark.createDataFrame(rows, STRENGTHS, verifySchema=False))
    lasting.unpersist()
    now.unpersist()
    return strengths


def team_strength(matches: DataFrame, part_size: int = PART) -> DataFrame:
    """Matches, points and strength of every team of a season.  Only scored matches
    between two different named teams count."""
    scored = matches.filter("final_score_home is not null and final_score_away is not null and home_team != away_team")
    largest, seasons = scored.groupBy("season").count().agg(F.max("count"), F.count("*")).first()
    parts = math.ceil((largest or 1) / part_size)

    home_first = F.col("home_team") < F.col("away_team")
    ahead = F.signum(F.col("final_score_home") - F.col("final_score_away")) * F.when(home_first, 1).otherwise(-1)
    pairs = scored.groupBy("season", F.least("home_team", "away_team").alias("a"), F.greatest("home_team", "away_team").alias("b")).agg(
        F.count("*").alias("n"), F.count_if(ahead > 0).alias("a_wins"), F.count_if(ahead < 0).alias("b_wins")
    )
    sides = [F.struct(F.col(x).alias("team"), F.col(y).alias("opponent"), F.col(f"{x}_wins").alias("wins")) for x, y in ("ab", "ba")]
    met = pairs.select("season", "n", (F.col("n") - F.col("a_wins") - F.col("b_wins")).alias("draws"), F.inline(F.array(*sides)))
    part_of = [F.pmod(F.xxhash64(c), F.lit(parts)).alias(name) for c, name in (("team", "part"), ("opponent", "their_part"))]
    met = met.select("*", *part_of).groupBy("season", "part")
    if parts == 1:
        return met.applyInArrow(_solved_alone, STRENGTHS)

    def kept(key: tuple, rows: pa.Table) -> pa.Table:
        return pa.table({"season": [key[0].as_py()], "part": [key[1].as_py()], "kept": pa.array([pickle.dumps(vars(Part.of(rows)))], pa.binary())})

    built = met.applyInArrow(kept, "season string, part long, kept binary").rdd
    states = built.map(lambda r: ((r["season"], r["part"]), pickle.loads(r["kept"])))
    return _solved_together(matches.sparkSession, states, seasons * parts)
