"""Take a faulty load back out of the raw log and repair what was published from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.operators.clean import valid_keys
from panelspark.plans import models
from panelspark.plans.analysis import changes_between
from panelspark.schema import STAGING_COLUMNS, STAGING_KEY, STAGING_SCHEMA
from panelspark.session import materialize
from panelspark.sources import loads, paths, sinks

CHANGES = "pays_code string, annee bigint, indicateur_code string, change string, faulty_value double, restored_value double"


def store(raw: DataFrame, folder: str) -> None:
    """Store the log by load, and the latest observations as part 0 of a table."""
    spark = raw.sparkSession
    loads.append_loads(raw, paths.join(folder, "log"))
    stg = models.staging_long(loads.read_loads(spark, paths.join(folder, "log")))
    sinks.write_part(stg.withColumn("removed", F.lit(False)), paths.join(folder, "staging"), 0)


def read_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The latest observations as they are published now."""
    schema = T.StructType([*STAGING_SCHEMA.fields, T.StructField("removed", T.BooleanType())])
    parts = sinks.read_parts(spark, paths.join(folder, "staging"), schema)
    return sinks.current_rows(parts, STAGING_KEY).select(*STAGING_COLUMNS)


def take_out(spark: SparkSession, folder: str, load: int) -> DataFrame:
    """Take one load out; return the observations that it had decided.

    Only keys that the load holds are looked at. Its rows are kept in the table
    ``removed_loads``; stored observations get the version before, or go if there is
    none; last, the load is hidden from the log. Each step is done once, so a run
    that was stopped can be repeated, and taking a load out twice changes nothing.
    """
    log = paths.join(folder, "log")
    faulty = loads.read_loads(spark, log, load=load)
    if faulty.isEmpty():
        return spark.createDataFrame([], CHANGES)
    keys = valid_keys(faulty).select("countryiso3code", "date", F.col("indicator.id").alias("series")).distinct().alias("k")
    rows = loads.read_loads(spark, log).alias("r")
    same = ((F.col("r.countryiso3code") == F.col("k.countryiso3code")) & (F.col("r.date") == F.col("k.date"))
            & F.col("r.indicator.id").eqNullSafe(F.col("k.series")))
    touched = materialize(rows.join(keys, same, "left_semi"))
    published, restored = models.staging_long(touched), models.staging_long(touched.where(F.col(loads.LOAD) != load))
    changed = materialize(changes_between(restored, published).select(
        *STAGING_KEY, F.when(F.col("change") == "new", F.lit("removed")).otherwise(F.lit("restored")).alias("change"),
        F.col("new_value").alias("faulty_value"), F.col("old_value").alias("restored_value")))

    sinks.write_part(faulty.drop(loads.LOAD), paths.join(folder, "removed_loads"), load)
    back, gone = changed.where("change = 'restored'"), changed.where("change = 'removed'")
    entries = (_of(restored, back).withColumn("removed", F.lit(False))
               .unionByName(_of(published, gone).withColumn("removed", F.lit(True))))
    sinks.write_part(entries, paths.join(folder, "staging"), len(loads.withdrawn_loads(spark, log)) + 1)
    loads.withdraw_load(spark, log, load)
    return changed


def _of(stg: DataFrame, keys: DataFrame) -> DataFrame:
    wanted = keys.select(*[F.col(k).alias(f"_{k}") for k in STAGING_KEY])
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in STAGING_KEY]
    return stg.join(wanted, same[0] & same[1] & same[2], "left_semi")
