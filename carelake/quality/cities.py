"""Canonicalization of misspelled city names, so that reports group each city under one name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.cleaning.customers import UNKNOWN_CITY, repair_cities
from carelake.operators.fuzzy import match_within_two_edits
from carelake.sources.scratch import materialize


def merge_city_spellings(raw_customers: DataFrame) -> DataFrame:
    """Map each cleaned city to the most frequent spelling within edit distance 2, which may be itself.

    Ties are broken by edit distance, then by code-point order. The mapping is not applied transitively.
    """
    spellings = repair_cities(raw_customers.groupBy("ciudad").count())
    cities = materialize(
        spellings.groupBy(F.col("ciudad_limpia").alias("ciudad"))
        .agg(F.sum("count").alias("row_count"))
        .filter(~F.col("ciudad").isin("", UNKNOWN_CITY))
    )
    probes = cities.withColumnRenamed("ciudad", "probe")
    # A spelling is only replaced by a more frequent one, so spellings that occur once can never be targets.
    targets = cities.filter("row_count > 1").selectExpr(
        "ciudad AS target", "row_count AS target_count"
    )
    fuzzy_matches = match_within_two_edits(probes, targets).join(targets, "target")
    self_matches = probes.selectExpr(
        "probe", "probe AS target", "0 AS distance", "row_count AS target_count"
    )
    return (
        fuzzy_matches.unionByName(self_matches)
        .groupBy("probe")
        .agg(
            F.expr("min_by(target_count, distance) AS row_count"),
            F.expr("min(struct(-target_count AS rarity, distance, target)) AS best"),
        )
        .selectExpr(
            "probe AS ciudad",
            "row_count",
            "best.target AS canonical",
            "best.distance AS edit_distance",
        )
    )
