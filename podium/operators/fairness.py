"""Whether item draws were equally lucky for everyone."""

from __future__ import annotations

from math import erfc, exp, lgamma, log, sqrt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.scoring import explode_items
from podium.rules import ContestRules
from podium.session import shared_dir

# A group is flagged if its p-value times the number of groups is below this.
LEVEL = 0.01


def chance_of_more(chi_square: float, freedom: int) -> float:
    """The chance of a value at least as great under the chi-square distribution."""
    half = chi_square / 2
    if half <= 0:
        return 1.0
    odd = freedom % 2
    powers = (k + odd / 2 for k in range(freedom // 2))
    return min(1.0, (erfc(sqrt(half)) if odd else 0.0) + sum(exp(p * log(half) - half - lgamma(p + 1)) for p in powers))


def draw_fairness(events: DataFrame, rules: ContestRules) -> DataFrame:
    """Compares the drawn items of every platform and every day with all other items.

    Items are counted by platform, day and kind in one pass over the log. Each group
    then gets Pearson's statistic for the table of this group and the rest by kind, and
    is flagged if so great a value is unlikely, given how many groups are tested.
    Without other items, or with one kind only, there is nothing to compare: nulls.
    """
    kind = F.col(rules.item_field).alias("kind")
    items = explode_items(events, rules, keep=("platform", "created_at")).where(kind.isNotNull())
    day = F.date_format("created_at", "yyyy-MM-dd").alias("day")
    counted = items.groupBy("platform", day, kind).agg(F.count(F.lit(1)).alias("n"))
    groups = F.array(
        F.struct(F.lit("platform").alias("dimension"), F.col("platform").alias("value")),
        F.struct(F.lit("day").alias("dimension"), F.col("day").alias("value")),
    )
    cells = counted.select(F.explode(groups).alias("g"), "kind", "n").groupBy("g.dimension", "g.value", "kind").agg(F.sum("n").alias("n"))
    shared_dir(events.sparkSession)
    cells = cells.checkpoint()

    whole = cells.where("dimension = 'day'").agg(F.sum("n").alias("total"), F.countDistinct("kind").alias("kinds"))
    tests = cells.select("dimension", "value").distinct().agg(F.count(F.lit(1)).alias("tests"))
    of_kind = F.sum("n").over(Window.partitionBy("dimension", "kind"))
    of_group = F.sum("n").over(Window.partitionBy("dimension", "value"))
    cells = cells.withColumns({"of_kind": of_kind, "items": of_group}).join(F.broadcast(whole)).join(F.broadcast(tests))
    share = F.col("items") / F.col("total")
    gap = F.col("n") - F.col("of_kind") * share
    found = cells.groupBy("dimension", "value", "items", "total", "kinds", "tests").agg(
        F.sum(gap * gap / F.col("of_kind")).alias("present"), F.sum("of_kind").alias("seen")
    )
    # Kinds that a group never drew have no row; each adds its expected share squared.
    absent = share * share * (F.col("total") - F.col("seen"))
    others = F.col("total") - F.col("items")
    chi_square = F.when((others > 0) & (F.col("kinds") > 1), (F.col("present") + absent) / (share * (others / F.col("total"))))

    @F.pandas_udf("double")
    def p_value(values: pd.Series, kinds: pd.Series) -> pd.Series:
        return pd.Series([None if pd.isna(x) else chance_of_more(x, k - 1) for x, k in zip(values, kinds, strict=True)], dtype="float64")

    found = found.withColumn("chi_square", chi_square).withColumn("p_value", p_value("chi_square", "kinds"))
    flagged = F.coalesce(F.col("p_value") * F.col("tests") < LEVEL, F.lit(False))
    return found.select("dimension", "value", "items", "chi_square", "p_value", flagged.alias("flagged"))
