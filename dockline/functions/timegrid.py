"""Regular time grids.

A grid is described by its first slot, its slot count and its step; slots are
whole multiples of the step after the first. Bounds are computed on the driver
from the run parameters (a handful of scalars), so the slot count is known
before any plan is built and the grid can be generated per key with
``explode(sequence())`` instead of being joined in.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockline.functions.scalar import instant

HOUR = timedelta(hours=1)


@dataclass(frozen=True)
class Grid:
    """``count`` slots ``start, start + step, ...``, all instants in UTC."""

    start: datetime
    count: int
    step: timedelta = HOUR

    @property
    def end(self) -> datetime:
        return self.start + self.step * (self.count - 1)

    @property
    def step_us(self) -> int:
        return int(self.step / timedelta(microseconds=1))

    def slots(self) -> list[datetime]:
        return [self.start + self.step * i for i in range(self.count)]


def floor_to(ts: datetime, step: timedelta = HOUR) -> datetime:
    """Floor an instant to a whole multiple of the step since the epoch."""
    ts = instant(ts)
    epoch = datetime(1970, 1, 1, tzinfo=ts.tzinfo)
    return epoch + ((ts - epoch) // step) * step


def trailing_grid(as_of: str | datetime, lookback: timedelta = timedelta(hours=24), step: timedelta = HOUR) -> Grid:
    """Slots from the floor of ``as_of`` minus ``lookback`` up to that floor, both ends included.

    The default gives 25 hourly slots: one day at one hour, ends included.
    """
    end = floor_to(as_of, step)
    count = int(lookback // step) + 1
    return Grid(end - step * (count - 1), count, step)


def window_grid(after: str | datetime, up_to: str | datetime, step: timedelta = HOUR) -> Grid:
    """The whole slots in ``(after, up_to]``."""
    first = floor_to(after, step) + step
    last = floor_to(up_to, step)
    return Grid(first, max(int((last - first) // step) + 1, 0), step)


def day_grid(day: str, step: timedelta = HOUR) -> Grid:
    """The slots of one UTC calendar day (24 at one hour)."""
    start = instant(f"{day} 00:00:00")
    return Grid(start, int(timedelta(days=1) // step), step)


def slot_index(ts: Column, grid: Grid) -> Column:
    """Index of the first slot at or after ``ts`` (0 for anything before the grid).

    An observation at 10:00:20 first fills the 11:00 slot; one exactly at 10:00
    fills the 10:00 slot. Integer microsecond arithmetic keeps it exact.
    """
    start_us = int((grid.start - datetime(1970, 1, 1, tzinfo=grid.start.tzinfo)) / timedelta(microseconds=1))
    delta = F.unix_micros(ts) - F.lit(start_us)
    step = F.lit(grid.step_us)
    # ceil(delta / step) for delta > 0; the dividend is made an exact multiple first,
    # so the quotient is an exact integer; everything earlier maps to slot 0
    up = delta + step - F.lit(1)
    return F.when(delta <= 0, F.lit(0).cast("long")).otherwise(((up - up % step) / step).cast("long"))


def slot_time(index: Column, grid: Grid) -> Column:
    """The instant of slot ``index``."""
    start_us = int((grid.start - datetime(1970, 1, 1, tzinfo=grid.start.tzinfo)) / timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(start_us) + index * F.lit(grid.step_us))
