"""Which bikes to drive from nearly full stations to nearly empty ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockline.plans.nearby import EARTH_M, distance_m
from dockline.session import run_folder
from dockline.sources import tables

MOVES = "from_code string, from_lon double, from_lat double, to_code string, to_lon double, to_lat double, bikes long"
#: Moves that one task plans anew together, and the gain below which a round is not worth another.
BLOCK, WORTHWHILE = 400, 0.002
#: Halvings of the map along each axis that order places, and those that make a cell.
LEVELS, CELL_LEVELS = 16, 5


def surpluses(stations: DataFrame) -> DataFrame:
    """Stations over 80% or under 20% full, with the bikes ``over`` half of their docks (negative: missing)."""
    bikes, docks = F.col("numbikesavailable"), F.col("numdocksavailable")
    known = stations.where((bikes >= 0) & (docks >= 0))
    over = bikes - F.floor((bikes + docks) / 2)
    return known.where((5 * bikes > 4 * (bikes + docks)) | (5 * bikes < bikes + docks)).select("station_code", "lon", "lat", over.alias("over")).where("over <> 0")


def plan(stations: DataFrame, block: int = BLOCK) -> DataFrame:
    """Bikes to move between stations, with little driving: ``from_code, to_code, bikes, distance_m``.

    ``stations`` has ``station_code, lon, lat, numbikesavailable, numdocksavailable``.
    As many bikes move as the smaller of what can be given and taken. A first plan
    pairs bikes with free docks in the order in which a curve visits their
    stations. Then blocks of nearby moves are each planned anew at the least
    distance, by where they start and by where they end in turn, and with other
    borders each time, until that gains no more. A plan that fits one block is the best there is.
    """
    spark = stations.sparkSession
    folder = run_folder(spark, "rebalancing")
    uneven = tables.materialize(surpluses(stations), f"{folder}/stations")
    moves = tables.materialize(first_moves(uneven), f"{folder}/moves-0")
    driven, idle, turn, one_block = total(moves), 0, 0, moves.count() <= block
    while idle < 4 and not (one_block and turn):
        place = [F.coalesce(*ends) for ends in (("from_lon", "to_lon"), ("from_lat", "to_lat"))]
        if turn % 2:
            place = [F.coalesce(*ends) for ends in (("to_lon", "from_lon"), ("to_lat", "from_lat"))]
        numbered = running_total(moves.withColumns({"lon": place[0], "lat": place[1]}), F.lit(1), turn * 0.381966 % 1)
        blocks = numbered.withColumn("block", F.floor((F.col("before") + turn % 3 * block // 3) / block)).drop("lon", "lat", "before")
        moves = tables.materialize(blocks.groupBy("block").applyInPandas(replan, MOVES), f"{folder}/moves-{turn + 1}")
        now = total(moves)
        idle = idle + 1 if driven - now <= WORTHWHILE * driven else 0
        driven, turn = now, turn + 1
    away = distance_m(F.col("from_lon"), F.col("from_lat"), F.col("to_lon"), F.col("to_lat"))
    return moves.where("from_code is not null and to_code is not null").groupBy("from_code", "to_code").agg(
        F.sum("bikes").alias("bikes"), F.first(away).alias("distance_m")
    )


def total(moves: DataFrame) -> float:
    """The metres that all bikes are driven."""
    away = distance_m(F.col("from_lon"), F.col("from_lat"), F.col("to_lon"), F.col("to_lat"))
    return moves.where("from_code is not null and to_code is not null").agg(F.sum(F.col("bikes") * away)).first()[0] or 0.0


def first_moves(uneven: DataFrame) -> DataFrame:
    """Each bike and each free dock in curve order, paired; what the larger side has left keeps a null partner."""
    sums = uneven.agg(F.sum(F.greatest("over", F.lit(0))), F.sum(F.greatest(-F.col("over"), F.lit(0)))).first()
    most, least = max(sums[0] or 0, sums[1] or 0), min(sums[0] or 0, sums[1] or 0)

    def units(side: str, sign: int, count: int) -> DataFrame:
        own = uneven.where(F.col("over") * sign > 0)
        each = running_total(own, F.abs("over"), 0).withColumn("unit", F.explode(F.sequence(F.col("before"), F.col("before") + F.abs("over") - 1)))
        # the smaller side's units spread evenly over the larger side's
        at = F.col("unit") if count == most else F.floor(F.col("unit") * F.lit(most) / F.lit(max(least, 1)))
        return each.select(at.alias("at"), *[F.col(c).alias(f"{side}_{n}") for c, n in (("station_code", "code"), ("lon", "lon"), ("lat", "lat"))])

    paired = units("from", 1, sums[0] or 0).join(units("to", -1, sums[1] or 0), "at", "full")
    ends = ["from_code", "from_lon", "from_lat", "to_code", "to_lon", "to_lat"]
    return paired.groupBy(*ends).agg(F.count("*").alias("bikes"))


def running_total(df: DataFrame, amount: Column, shift: float) -> DataFrame:
    """``before``: the sum of ``amount`` over all rows that a curve through their places visits earlier.

    The curve goes through the quarters of a map, their quarters and so on;
    ``shift`` moves the map under them. Rows are summed per cell first, so only
    the cells, of which there are few, are ever put in one order.
    """
    box = df.agg(F.min("lon"), F.max("lon"), F.min("lat"), F.max("lat")).first()
    key = F.lit(0).cast("long")
    for bit, (axis, low, high) in enumerate((("lon", box[0], box[1]), ("lat", box[2], box[3]))):
        span = max((high or 0) - (low or 0), 1e-9)
        at = F.floor(((F.col(axis) - F.lit(low or 0.0)) / span + shift) / 2.001 * 2**LEVELS).cast("long")
        for level in range(LEVELS):
            key = key.bitwiseOR(F.shiftleft(F.shiftright(at, level).bitwiseAND(F.lit(1)), 2 * level + bit))
    placed = df.withColumns({"curve": key, "amount": amount.cast("long")}).withColumn("cell", F.shiftright("curve", 2 * (LEVELS - CELL_LEVELS)))
    cells = placed.groupBy("cell").agg(F.sum("amount").alias("sum"))
    earlier = cells.select("cell", (F.sum("sum").over(Window.orderBy("cell")) - F.col("sum")).alias("earlier"))
    ties = [c for c in ("station_code", "from_code", "to_code") if c in df.columns]
    within = Window.partitionBy("cell").orderBy("curve", *ties).rowsBetween(Window.unboundedPreceding, 0)
    return placed.withColumn("upto", F.sum("amount").over(within)).join(earlier, "cell").select(
        *df.columns, (F.col("earlier") + F.col("upto") - F.col("amount")).alias("before")
    )


def replan(moves: pd.DataFrame) -> pd.DataFrame:
    """The same bikes and docks as in ``moves``, paired anew at the least distance."""
    sides = []
    for side in ("from", "to"):
        named = [f"{side}_{c}" for c in ("code", "lon", "lat")]
        sides.append(moves.dropna(subset=[named[0]]).groupby(named, as_index=False)["bikes"].sum())
    give, take = sides
    lon1, lat1 = (np.radians(give[c].to_numpy(float))[:, None] for c in ("from_lon", "from_lat"))
    lon2, lat2 = (np.radians(take[c].to_numpy(float))[None, :] for c in ("to_lon", "to_lat"))
    half = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    metres = 2 * EARTH_M * np.arcsin(np.minimum(1, np.sqrt(half)))
    given, taken = give["bikes"].to_numpy(), take["bikes"].to_numpy()
    sent = cheapest(metres, given, taken) if given.sum() <= taken.sum() else cheapest(metres.T, taken, given).T
    i, j = np.nonzero(sent)
    pairs = pd.concat([give.drop(columns="bikes").iloc[i].reset_index(drop=True), take.drop(columns="bikes").iloc[j].reset_index(drop=True)], axis=1)
    parts = [pairs.assign(bikes=sent[i, j]), give.assign(bikes=given - sent.sum(1)), take.assign(bikes=taken - sent.sum(0))]
    columns = ["from_code", "from_lon", "from_lat", "to_code", "to_lon", "to_lat", "bikes"]
    anew = pd.concat([p.reindex(columns=columns) for p in parts if (p["bikes"] > 0).any()]).query("bikes > 0")
    return anew.astype({"from_code": object, "to_code": object})


def cheapest(cost: np.ndarray, supply: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Amounts from each row to each column that place all of ``supply`` at the least cost; ``demand`` is at least as large.

    Rows are placed one after the other, each along the cheapest chain of changes
    to earlier rows. Prices keep the search to costs that are not negative.
    """
    sent = np.zeros(cost.shape, dtype=np.int64)
    row_price, column_price = np.zeros(len(supply)), np.zeros(len(demand))
    free = demand.astype(np.int64).copy()
    for row, left in enumerate(supply.astype(np.int64)):
        while left > 0:
            reach, via = cost[row] - row_price[row] - column_price, np.full(len(demand), row)
            closed = np.zeros(len(demand), dtype=bool)
            entry = {row: (0.0, -1)}  # how far each reached row is, and the column it would give up
            while True:
                column = int(np.argmin(np.where(closed, np.inf, reach)))
                far = reach[column]
                if free[column] > 0:
                    break
                closed[column] = True
                for other in np.flatnonzero(sent[:, column]):
                    if other not in entry:
                        entry[other] = (far, column)
                        longer = far + cost[other] - row_price[other] - column_price
                        better = ~closed & (longer < reach)
                        reach[better], via[better] = longer[better], other
            for other, (at, _) in entry.items():
                row_price[other] += far - at
            column_price[closed] -= far - reach[closed]
            chain, at = [], column
            while at >= 0:
                chain.append((via[at], at))
                at = entry[via[at]][1]
            amount = min(left, free[column], *[sent[r, entry[r][1]] for r, _ in chain[:-1]])
            for r, c in chain:
                sent[r, c] += amount
                if entry[r][1] >= 0:
                    sent[r, entry[r][1]] -= amount
            free[column] -= amount
            left -= amount
    return sent
