"""Data-quality checks that report instead of failing a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tucano.operators.dimensions import bounded_broadcast


def rule_counts(df: DataFrame, rules: dict) -> DataFrame:
    """One row per named rule with the number of rows breaking it.

    ``rules`` maps a rule name to a boolean Column that is true on violation.
    All rules are counted in a single pass, then unpivoted.
    """
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{name}', `{name}`" for name in rules)
    return wide.selectExpr(f"stack({len(rules)}, {stack}) as (rule, violations)").select(
        "rule", F.col("violations").cast("bigint").alias("violations")
    )


def orphan_counts(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, fact_table: str) -> DataFrame:
    """Fact rows whose non-NULL key has no dimension row, and rows with a NULL key.

    One left join against the distinct dimension keys (broadcast when their
    measured size allows) and one aggregate pass.
    """
    members = dim.select(F.col(dim_key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    joined = fact.select(F.col(fact_key).alias("_k")).join(bounded_broadcast(members), "_k", "left")
    return joined.agg(
        F.count_if(F.col("_k").isNotNull() & F.col("_hit").isNull()).cast("bigint").alias("orphans"),
        F.count_if(F.col("_k").isNull()).cast("bigint").alias("null_keys"),
    ).select(
        F.lit(fact_table).alias("fact_table"),
        F.lit(fact_key).alias("key_column"),
        "orphans",
        "null_keys",
    )
