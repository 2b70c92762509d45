"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.llm import common, copies, mixing, near_copies, packing, quality


def _only(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The documents that ``judged`` marks as kept."""
    return docs.join(judged.where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like trusted texts of their language."""
    return _only(docs, quality.judged(docs, quality.trusted_documents(spark, sf_dir)))


def one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of documents that are equal without white space."""
    return _only(docs, copies.exact_copies(docs))


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of documents linked by similar five-word shingles."""
    return _only(docs, near_copies.near_copies(docs))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of all sources in proportion to their weights; some are taken more than once."""
    return mixing.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents and their places in training sequences."""
    return packing.pack_table(docs)


STAGES = [
    ("quality", good_quality),
    ("exact copies", one_of_equal),
    ("near copies", one_of_similar),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written to the shared folder before the next."""
    docs = common.read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = common.store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
