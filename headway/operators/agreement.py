"""Two tables of arrivals, built by different branches, compared one by one."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, functions as F

from headway import config, schemas

ARRIVAL_KEY = [*config.ENTRY_KEY, "session_start"]


def compare_arrivals(stream: DataFrame, warehouse: DataFrame) -> DataFrame:
    """One row per arrival that either side has, and whether they agree in every column.

    Arrivals pair up on line, vehicle, station and start, nulls equal. The
    ``outcome`` is ``equal``, ``differs``, ``stream_only`` or
    ``warehouse_only``; a side without the arrival has null values.
    """
    rest = [c for c in schemas.ARRIVAL_COLUMNS if c not in ARRIVAL_KEY]

    def side(arrivals: DataFrame, name: str) -> DataFrame:
        return arrivals.select(*[F.col(c).alias(f"{name}_{c}") for c in ARRIVAL_KEY], F.struct(*rest).alias(name))

    pairs = side(stream, "stream").join(side(warehouse, "warehouse"), reduce(and_, [
        F.col(f"stream_{c}").eqNullSafe(F.col(f"warehouse_{c}")) for c in ARRIVAL_KEY]), "full")
    outcome = (F.when(F.col("warehouse").isNull(), "stream_only").when(F.col("stream").isNull(), "warehouse_only")
               .when(F.col("stream").eqNullSafe(F.col("warehouse")), "equal").otherwise("differs"))
    return pairs.select(
        *[F.coalesce(f"stream_{c}", f"warehouse_{c}").alias(c) for c in ARRIVAL_KEY], outcome.alias("outcome"),
        *[F.col(f"{name}.{c}").alias(f"{name}_{c}") for c in ("completed", "delay_s") for name in ("stream", "warehouse")])
