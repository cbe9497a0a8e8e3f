"""Regions and income levels from the service's country list, and totals by them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions import safe_ratio
from panelspark.functions.scalars import finite_or_null
from panelspark.sources import pages as page_ops

#: Region of rows that sum up other countries.
AGGREGATES = "Aggregates"


def country_list(pages: DataFrame) -> DataFrame:
    """``code``, ``region`` and ``income_level`` of every country in the saved pages of
    the service's country list. A country listed more than once has one row."""
    field = lambda name: F.try_variant_get("record", f"$.{name}", "string")
    return (page_ops.valid_records(page_ops.drop_failed_series(pages))
            .select(field("id").alias("code"), F.struct(field("region.value").alias("region"),
                                                        field("incomeLevel.value").alias("income_level")).alias("place"))
            .where("code IS NOT NULL").groupBy("code").agg(F.max("place").alias("place")).select("code", "place.*"))


def fill_places(dim: DataFrame, listed: DataFrame) -> DataFrame:
    """The country dimension with region and income level filled in; countries that
    the list lacks keep NULL in both."""
    kept = dim.drop("region", "income_level")
    return kept.join(listed, F.col("countryiso3code") == F.col("code"), "left").select(*dim.columns)


def regional_accounts(wide: DataFrame, dim: DataFrame) -> DataFrame:
    """Countries, output and population per region, income level and year. Rows that
    sum up other countries are left out, as are those without both figures."""
    figures = wide.where(finite_or_null(F.col("PIB")).isNotNull() & finite_or_null(F.col("Population")).isNotNull())
    placed = figures.join(dim.select("countryiso3code", "region", "income_level"), F.col("pays_code") == F.col("countryiso3code"))
    return (placed.where(~F.col("region").eqNullSafe(AGGREGATES)).groupBy("region", "income_level", "annee")
            .agg(F.count("*").alias("countries"), F.sum("PIB").alias("pib"), F.sum("Population").alias("population"))
            .withColumn("pib_par_habitant", safe_ratio("pib", "population")))
