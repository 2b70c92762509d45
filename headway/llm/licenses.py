"""Licences of files, from notices in them and from licence files above them.

Lines that speak of a licence are compared with known notices by the cosine
of sparse TF-IDF vectors. A file without a notice of its own takes the
licence of the nearest directory above it that has a licence file. Equal
lines are compared once, and directories are looked up once for all their
files, so that neither a very common notice nor a very full directory weighs
on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm import common

# Licence identifiers and the names by which notices call them.
NAMES = {
    "Apache-2.0": "Apache License, Version 2.0",
    "MIT": "MIT License",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "MPL-2.0": "Mozilla Public License, Version 2.0",
    "CC0-1.0": "CC0 1.0 Universal",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "Unlicense": "Unlicense",
}
# Ways in which notices name a licence.
PHRASES = ("Licensed under the {}", "Released under the {}", "This work is licensed under the {}", "{}",
           "SPDX-License-Identifier: {id}")
# A line is a notice only if it has one of these.
MARKERS = "(?i)licen[sc]e|public domain|creative commons|copyright"
# File names, without their ending, that hold the licence of a directory.
FILES = r"(?i)(^|/)(licen[sc]e|copying|unlicense)([.-][^/]*)?$"
LEAST = 0.75


def _terms(line: str) -> F.Column:
    """Lower-case words and version numbers of a column."""
    return F.regexp_extract_all(F.lower(line), F.lit(r"([a-z0-9]+(?:\.[0-9]+)*)"), F.lit(1))


def _templates(spark: SparkSession) -> DataFrame:
    rows = [(name, phrase.format(title, id=name)) for name, title in NAMES.items() for phrase in PHRASES]
    values = ", ".join(f"('{name}', '{text}')" for name, text in rows)
    return spark.sql(f"select * from values {values} as t(license, notice)")


def notices(lines: DataFrame, least: float = LEAST) -> DataFrame:
    """The licence that each distinct ``line`` names: ``line, license, cosine``.

    Weights are term counts times the inverse document frequency over all
    lines and templates. Lines whose best cosine is below ``least`` are left
    out; of equal cosines the first identifier wins.
    """
    templates = _templates(lines.sparkSession)
    texts = lines.select("line", F.lit(None).cast("string").alias("license")).union(
        templates.select(F.col("notice").alias("line"), "license"))
    terms = texts.select("line", "license", F.explode(_terms("line")).alias("term")).groupBy(
        "line", "license", "term").agg(F.count("*").alias("tf"))
    n = texts.agg(F.count("*").alias("n"))
    rare = terms.groupBy("term").agg(F.count("*").alias("df")).join(F.broadcast(n)).select(
        "term", (F.log(F.col("n") / F.col("df")) + 1).alias("idf"))
    weighted = terms.join(rare, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")))
    vectors = weighted.groupBy("line", "license").agg(
        length.alias("length"), F.collect_list(F.struct("term", "weight")).alias("terms"))
    vectors = vectors.select("line", "license", F.explode("terms").alias("t"), "length").select(
        "line", "license", "t.term", (F.col("t.weight") / F.col("length")).alias("weight"))
    # As many rows as the templates have terms, whatever the lines.
    known = F.broadcast(vectors.where("license is not null").select(
        F.col("line").alias("notice"), F.col("license").alias("named"), "term", F.col("weight").alias("other")))
    cosines = vectors.where("license is null").join(known, "term").groupBy("line", "notice", "named").agg(
        F.sum(F.col("weight") * F.col("other")).alias("cosine"))
    best = cosines.groupBy("line").agg(F.min(F.struct((-F.round("cosine", 9)).alias("far"), "named")).alias("best"))
    return best.select("line", F.col("best.named").alias("license"), (-F.col("best.far")).alias("cosine")).where(
        F.col("cosine") >= least)


def scan(files: DataFrame, least: float = LEAST) -> DataFrame:
    """The licence of each file and where it comes from.

    ``files`` has a unique ``path``, with ``/`` between directories, and
    ``text``; other columns are not read. The best notice in a file counts,
    then the nearest licence file in its directory or above. A null or empty
    text has no notice; a null path inherits nothing. Returns ``path,
    license, cosine, origin``: ``origin`` is ``notice``, ``directory`` or null.
    """
    lines = files.select("path", F.explode(F.split("text", "\n")).alias("line")).where(
        F.col("line").rlike(MARKERS)).select("path", F.trim("line").alias("line"))
    lines = common.store(lines, "licence-lines")
    known = common.store(notices(lines.select("line").distinct(), least), "licence-notices")
    own = lines.join(known, "line").groupBy("path").agg(
        F.min(F.struct((-F.col("cosine")).alias("far"), "license")).alias("best")).select(
        "path", F.col("best.license").alias("license"), (-F.col("best.far")).alias("cosine"))
    own = common.store(own, "licence-files")

    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    declared = own.where(F.col("path").rlike(FILES)).groupBy(folder.alias("above")).agg(
        F.min(F.struct((-F.col("cosine")).alias("far"), "path", "license")).alias("best"))
    folders = files.where("path is not null").select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    depth = F.explode(F.sequence(F.lit(0), F.size(parts)))
    above = folders.select("folder", parts.alias("parts"), depth.alias("depth")).select(
        "folder", "depth", F.array_join(F.slice("parts", 1, F.col("depth")), "/").alias("above"))
    inherited = above.join(declared, "above").groupBy("folder").agg(
        F.max(F.struct("depth", F.col("best.license").alias("license"), F.col("best.far").alias("far"))).alias("best"))
    inherited = common.store(inherited.select("folder", F.col("best.license").alias("inherited"),
                                              (-F.col("best.far")).alias("cosine_above")), "licence-folders")
    out = files.select("path").join(own, "path", "left").withColumn("folder", folder).join(inherited, "folder", "left")
    return out.select("path", F.coalesce("license", "inherited").alias("license"),
                      F.coalesce("cosine", "cosine_above").alias("cosine"),
                      F.when(F.col("license").isNotNull(), "notice").when(F.col("inherited").isNotNull(), "directory")
                      .alias("origin"))
