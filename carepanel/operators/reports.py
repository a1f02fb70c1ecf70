"""Reports over items: drug usage ranking, catalog search and per-item counts.

Counting is a grouped aggregation over the event tables (partial counts before the shuffle).
Rankings run over the aggregated rows only, whose number is bounded by the dictionary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usage_ranking(window_infusions: DataFrame, drugs: DataFrame) -> DataFrame:
    """Drugs ranked by in-window rows (desc, ties by abbr), with shares and a Total row.

    ``drugs`` has itemid and abbr of the ranked items; drugs without rows count 0.
    Percentages are rounded half-even to 2 decimals and NULL when the total is 0.
    """
    counts = window_infusions.groupBy("itemid").agg(F.count(F.lit(1)).alias("rows"))
    per_drug = (drugs.select("itemid", "abbr").join(counts, "itemid", "left")
                .select("abbr", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
    # The ranking window holds one row per drug, a number fixed by the dictionary.
    order = Window.orderBy(F.col("rows").desc(), F.col("abbr").asc())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    ranked = per_drug.select(
        F.row_number().over(order).cast("int").alias("rank"), "abbr", "rows",
        F.sum("rows").over(running).alias("cum"),
        F.sum("rows").over(everything).alias("total"))

    def pct(c: str):
        return F.when(F.col("total") > 0, F.bround(F.lit(100.0) * F.col(c) / F.col("total"), 2))

    body = ranked.select("rank", "abbr", "rows", pct("rows").alias("percentage"),
                         pct("cum").alias("running_percentage"))
    total = per_drug.agg(F.sum("rows").cast("long").alias("rows")).select(
        F.lit(None).cast("int").alias("rank"), F.lit("Total").alias("abbr"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.lit(100.0).alias("percentage"), F.lit(100.0).alias("running_percentage"))
    return body.unionByName(total)


def catalog_search(catalog: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Catalog rows whose label or category contains a pattern (literal, case-sensitive),
    once per matching pattern: pattern, itemid, label, category, linksto."""
    pats = F.explode(F.array(*[F.lit(p) for p in patterns]))
    c = catalog.select(pats.alias("pattern"), "itemid", "label", "category", "linksto")
    hit = (F.coalesce(F.contains(F.col("label"), F.col("pattern")), F.lit(False))
           | F.coalesce(F.contains(F.col("category"), F.col("pattern")), F.lit(False)))
    return c.where(hit)


def pattern_counts(search: DataFrame, infusions: DataFrame) -> DataFrame:
    """Whole-table infusion rows per searched item; items that never occur count 0."""
    counts = infusions.groupBy("itemid").agg(F.count(F.lit(1)).alias("rows"))
    return (search.join(counts, "itemid", "left")
            .select("pattern", "itemid", "label",
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def item_row_counts(readings: DataFrame, infusions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows per source table and item, labelled from the catalog (NULL when uncatalogued)."""
    r = readings.groupBy("itemid").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "source", F.lit("chart_readings"))
    i = infusions.groupBy("itemid").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "source", F.lit("infusions"))
    return (r.unionByName(i).join(catalog.select("itemid", "label"), "itemid", "left")
            .select("source", "itemid", "label", F.col("rows").cast("long")))


def item_profile(readings: DataFrame, catalog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per charted item: rows, numeric rows, and sketched distinct stays and patients."""
    agg = readings.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("rows"), F.count("valuenum").alias("numeric_rows"),
        F.approx_count_distinct("stay_id", rsd).alias("stays_estimate"),
        F.approx_count_distinct("subject_id", rsd).alias("patients_estimate"))
    return (agg.join(catalog.select("itemid", "label"), "itemid", "left")
            .select("itemid", "label", F.col("rows").cast("long"),
                    F.col("numeric_rows").cast("long"),
                    F.col("stays_estimate").cast("long"),
                    F.col("patients_estimate").cast("long")))
