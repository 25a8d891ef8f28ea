"""Decoding WKB (multi)polygons into nested polygon columns.

Spark SQL cannot reinterpret eight bytes as a double, so decoding runs as an
Arrow-batched pandas UDF. The module registers itself to be pickled by value,
so executors need not have the package installed.
"""

from __future__ import annotations

import struct
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F

from dockline.schemas import MULTIPOLYGON

cloudpickle.register_pickle_by_value(sys.modules[__name__])

POLYGON = 3
MULTI = 6


def decode_multipolygon(buf: bytes | None):
    """One WKB polygon or multipolygon as parts -> rings -> ``{lon, lat}`` vertices.

    Each geometry (and each part of a multipolygon) carries its own byte-order
    flag; coordinates are copied bit for bit. Other geometry types give None.
    """
    if buf is None:
        return None
    view = memoryview(buf)
    pos = 0

    def header():
        nonlocal pos
        order = "<" if view[pos] == 1 else ">"
        (kind,) = struct.unpack_from(order + "I", view, pos + 1)
        pos += 5
        return order, kind & 0xFFFF

    def count(order):
        nonlocal pos
        (n,) = struct.unpack_from(order + "I", view, pos)
        pos += 4
        return n

    def polygon(order):
        nonlocal pos
        rings = []
        for _ in range(count(order)):
            n = count(order)
            xy = np.frombuffer(view, dtype=np.dtype("f8").newbyteorder(order), count=2 * n, offset=pos)
            pos += 16 * n
            rings.append([{"lon": float(xy[2 * i]), "lat": float(xy[2 * i + 1])} for i in range(n)])
        return rings

    order, kind = header()
    if kind == POLYGON:
        return [polygon(order)]
    if kind == MULTI:
        parts = []
        for _ in range(count(order)):
            part_order, _kind = header()
            parts.append(polygon(part_order))
        return parts
    return None


@F.pandas_udf(MULTIPOLYGON)
def decode_wkb(wkb: pd.Series) -> pd.Series:
    """WKB polygon or multipolygon (either byte order) to a multipolygon; null gives null."""
    return wkb.map(lambda b: decode_multipolygon(None if b is None else bytes(b)))
