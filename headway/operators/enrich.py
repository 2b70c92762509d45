"""Enrich a fact table from a dimension and rank the large rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from headway.functions.ranking import global_row_number


def enrich_and_rank(orders: DataFrame, customers: DataFrame, threshold: float,
                    scratch_path: str) -> DataFrame:
    """Orders above ``threshold`` with their customer's segment, numbered by amount.

    The numbering counts all joined rows by amount descending (ties by order
    key). Every row ranked ahead of a surviving row has a larger or equal
    amount and so survives too; the rank can therefore be taken over the
    survivors alone, after the filter has cut the rows down. The numbering
    itself is a parallel sort (see ``global_row_number``), not a one-task window.
    """
    joined = orders.join(customers, orders["o_custkey"] == customers["c_custkey"], "left")
    above = joined.filter(F.col("o_totalprice") > F.lit(threshold)).select(
        "o_orderkey", F.col("c_mktsegment").alias("desk"), F.col("o_totalprice").alias("amount"))
    order = [F.col("amount").desc(), F.col("o_orderkey").asc(), F.col("desk").asc_nulls_first()]
    return global_row_number(above, order, scratch_path).select("o_orderkey", "desk", "amount", "rn")
