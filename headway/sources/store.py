"""Tables kept at a fixed place, replaced as a whole or day by day.

Every write goes to a folder of its own, and a line in a small log then says
that readers shall use it. So the next run, in whatever process, finds the
tables where it expects them, a write that fails leaves the old rows readable,
and several tables change at one moment. Folders that were replaced stay until
someone removes them: a query that began earlier may still read them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

_LOG = "run string, name string, day date, n_rows long"


class Store:
    """The tables below ``root`` as they are when it is opened, and one run that may replace some.

    Tables that are replaced by day have a column ``day``. One job at a time
    may write a table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        newest = self._log().groupBy("name", "day").agg(F.max(F.struct("run", "n_rows")).alias("at")).collect()
        # One entry for each table, or for each of its days.
        self._current = {(row.name, row.day): row["at"] for row in newest}
        last = max((at["run"] for at in self._current.values()), default="0-")
        # Sorts after all runs so far.
        self.run = f"{int(last.split('-')[0]) + 1:08d}-{uuid.uuid4().hex[:8]}"

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG).parquet(f"{self.root}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _LOG)

    def read(self, name: str, schema: StructType, days: Iterable[dt.date] | None = None,
             since: dt.date | None = None, but: Iterable[dt.date] = ()) -> DataFrame:
        """The rows in force: of all days, of ``days``, or of those from ``since`` on, without the days ``but``.

        A table that was never written is empty.
        """
        wanted, left_out = None if days is None else set(days), set(but)
        paths = [f"{self.root}/{name}/run={at['run']}" + ("" if day is None else f"/day={day}")
                 for (table, day), at in self._current.items()
                 if table == name and at["n_rows"] and (wanted is None or day in wanted)
                 and (since is None or day >= since) and day not in left_out]
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*paths)
        return rows.select(*schema.fieldNames())

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write rows that ``commit`` may put in force later, and read them back."""
        path = f"{self.root}/{name}/run={self.run}"
        (rows.write.partitionBy("day") if "day" in rows.columns else rows.write).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def commit(self, written: Mapping[str, DataFrame], days: Mapping[str, Iterable[dt.date]] = {}) -> None:
        """Put tables that ``write`` returned in force, all at one moment.

        A table in ``days`` gives up its earlier rows of these days, also where
        it has no new ones; its other days stay. The rest are replaced whole.
        """
        entries = []
        for name, rows in written.items():
            if name in days:
                gone = self.spark.createDataFrame([(day, 0) for day in days[name]], "day date, n_rows long")
                counts = rows.select("day", F.lit(1).cast("long").alias("n_rows")).unionByName(gone).groupBy("day").agg(
                    F.sum("n_rows").alias("n_rows"))
            else:
                counts = rows.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("day", F.lit(None).cast("date"))
            entries.append(counts.select(F.lit(self.run).alias("run"), F.lit(name).alias("name"), "day", "n_rows"))
        # One file, so that the tables change together.
        reduce(DataFrame.unionByName, entries).coalesce(1).write.mode("append").parquet(f"{self.root}/log")


def replace_table(spark: SparkSession, root: str, name: str, rows: DataFrame) -> DataFrame:
    """Replace the whole table ``name`` below ``root``, count its rows back and return it as stored."""
    store = Store(spark, root)
    written = store.write(name, rows)
    store.commit({name: written})
    return written
