"""Files in a streaming sink folder that the sink never committed, and the rows they add for careless readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def listed_files(spark: SparkSession, folder: str, committed_only: bool) -> DataFrame:
    """Parquet file paths under ``folder``.

    Reading a sink folder by its own path goes through the sink's commit log
    and sees only committed files; a wildcard below the folder bypasses the
    log and sees every file on storage. File contents are not read.
    """
    path = folder if committed_only else f"{folder.rstrip('/')}/*"
    listing = (spark.read.format("binaryFile")
               .option("pathGlobFilter", "*.parquet")
               .option("recursiveFileLookup", "true")
               .load(path))
    return listing.select(F.col("path"), F.col("length"), F.col("modificationTime"))


def orphan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parquet files on storage under a sink folder that no committed batch lists.

    They are left behind by batches that failed mid-write; readers of the
    folder never see them, but a raw listing or a glob does.
    """
    everything = listed_files(spark, folder, committed_only=False)
    committed = listed_files(spark, folder, committed_only=True).select("path")
    return everything.join(committed, "path", "left_anti")


def audit_sink_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Per ingest ``date`` and ``hour`` of a sink folder, rows committed against rows lying there.

    ``n_committed`` counts what readers of the folder see; ``n_listed`` also
    counts files that the sink never committed, as a reader that lists the
    files itself would; ``n_orphan_files`` is their number. Row counts come from
    the file footers, and nothing is changed. ``orphan_files`` gives the paths.
    """
    partition = "date date, hour int"
    everywhere = f"{folder.rstrip('/')}/*"

    def rows(path: str, name: str) -> DataFrame:
        found = spark.read.schema(partition).option("basePath", folder).parquet(path)
        return found.groupBy("date", "hour").agg(F.count(F.lit(1)).alias(name))

    # A file without rows still counts as lying there, so folders come from the listing.
    part = lambda name, kind: F.regexp_extract("path", rf"/{name}=([^/]*)/", 1).try_cast(kind)
    orphans = orphan_files(spark, folder).select("path", F.lit(1).alias("_orphan"))
    files = listed_files(spark, folder, committed_only=False).join(orphans, "path", "left").groupBy(
        part("date", "date").alias("date"), part("hour", "int").alias("hour")).agg(F.count("_orphan").alias("n_orphan_files"))
    for counts in (rows(folder, "n_committed"), rows(everywhere, "n_listed")):
        counts = counts.withColumnsRenamed({"date": "_date", "hour": "_hour"})
        files = files.join(counts, F.col("date").eqNullSafe(F.col("_date")) & F.col("hour").eqNullSafe(F.col("_hour")),
                           "left").drop("_date", "_hour")
    none = F.lit(0).cast("long")
    return files.select("date", "hour", F.coalesce("n_committed", none).alias("n_committed"),
                        F.coalesce("n_listed", none).alias("n_listed"), "n_orphan_files")
