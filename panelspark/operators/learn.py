"""Models trained on the feature table: growth regression, GDP-per-head
forecast and country clusters.

Training reads the data once per pass through distributed aggregates or
Spark ML estimators; only model coefficients reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import materialize


class SingularFit(ValueError):
    """Too few rows or collinear inputs for a least-squares fit."""


def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def ols(df: DataFrame, target: str, inputs: Sequence[str]) -> tuple[np.ndarray, int, float]:
    """Ordinary least squares with an intercept, from sufficient statistics.

    One pass computes means, a second the centred cross-products, each a
    single distributed aggregate of fixed size; the small normal equations
    are solved on the driver. Centring keeps the sums well conditioned.
    Returns (coefficients with the intercept first, rows used, R squared).
    """
    cols = [target, *inputs]
    rows = df.where(_all_finite(cols)).select(*cols)
    stats = rows.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols]).first()
    n = stats["n"]
    if n < len(inputs) + 1:
        raise SingularFit(f"{n} rows for {len(inputs) + 1} coefficients")
    means = {c: stats[c] for c in cols}
    centred = {c: F.col(c) - F.lit(means[c]) for c in cols}
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    sums = rows.agg(*[F.sum(centred[a] * centred[b]).alias(f"{a}|{b}") for a, b in pairs]).first()
    k = len(cols)
    m = np.zeros((k, k))
    for a, b in pairs:
        i, j = cols.index(a), cols.index(b)
        m[i, j] = m[j, i] = sums[f"{a}|{b}"]
    xtx, xty, syy = m[1:, 1:], m[1:, 0], m[0, 0]
    if np.linalg.matrix_rank(xtx) < len(inputs):
        raise SingularFit("inputs are collinear")
    beta = np.linalg.solve(xtx, xty)
    intercept = means[target] - sum(beta[i] * means[c] for i, c in enumerate(inputs))
    rss = syy - 2 * beta @ xty + beta @ xtx @ beta
    r2 = 1.0 - rss / syy if syy > 0 else float("nan")
    return np.concatenate([[intercept], beta]), n, float(r2)


def _all_finite(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & _finite(c)
    return cond


def regression_table(df: DataFrame, target: str, inputs: Sequence[str]) -> DataFrame:
    """The fitted coefficients as rows (term, coefficient, n_rows, r2)."""
    coef, n, r2 = ols(df, target, inputs)
    spark = df.sparkSession
    terms = ["intercept", *inputs]
    return spark.createDataFrame(
        [(t, float(c), int(n), float(r2)) for t, c in zip(terms, coef)],
        "term string, coefficient double, n_rows bigint, r2 double",
    )


def next_year_pairs(features: DataFrame, entity: str, period: str, value: str) -> DataFrame:
    """Rows paired with the entity's value one period later (calendar next)."""
    w = Window.partitionBy(entity).orderBy(period)
    return features.select(
        "*",
        F.lead(period).over(w).alias("_next_period"),
        F.lead(value).over(w).alias("_next_value"),
    ).select(
        "*",
        F.when(F.col("_next_period") == F.col(period) + 1, F.col("_next_value")).alias("target"),
    ).drop("_next_period", "_next_value")


def fit_forecast(features: DataFrame, entity: str = "pays_code", period: str = "annee",
                 value: str = "PIB_par_habitant", previous: str = "PIB_par_habitant_n1"):
    """Linear model of next-year value on the current and previous values.

    Returns the Spark ML model and the training frame.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    pairs = next_year_pairs(features, entity, period, value)
    train = pairs.where(_all_finite([value, previous, "target"]))
    assembler = VectorAssembler(inputCols=[value, previous], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="target", solver="normal", regParam=0.0)
    model = lr.fit(assembler.transform(train))
    return model, assembler


def forecast(features: DataFrame, entity: str = "pays_code", period: str = "annee",
             value: str = "PIB_par_habitant", previous: str = "PIB_par_habitant_n1") -> DataFrame:
    """Next-year forecast from each entity's latest row with a value. Where the
    year before has none, the value itself stands in for it."""
    model, assembler = fit_forecast(features, entity, period, value, previous)
    before = F.when(_all_finite([previous]), F.col(previous)).otherwise(F.col(value))
    latest = features.where(_all_finite([value])).withColumn(previous, before).withColumn(
        "_rn", F.row_number().over(Window.partitionBy(entity).orderBy(F.col(period).desc()))
    ).where(F.col("_rn") == 1)
    scored = model.transform(assembler.transform(latest))
    return scored.select(
        entity,
        "pays_nom",
        F.col(period).alias("base_year"),
        (F.col(period) + 1).alias("forecast_year"),
        F.col(value).alias("last_value"),
        F.col("prediction").alias("forecast"),
    )


def backtest(features: DataFrame, years: Sequence[int], entity: str = "pays_code", period: str = "annee",
             value: str = "PIB_par_habitant", previous: str = "PIB_par_habitant_n1") -> DataFrame:
    """Mean error in percent of the next-year forecast for past target years.

    For each year the model is fitted only on pairs whose target lies earlier, and
    is compared with the guess that nothing changes. Without a fit the model's
    error is NULL; years without a scored entity have no row.
    """
    pairs = materialize(next_year_pairs(features, entity, period, value).where(_all_finite([value, "target"])))
    before = F.when(_all_finite([previous]), F.col(previous)).otherwise(F.col(value))
    reports = []
    for year in years:
        train = pairs.where((F.col(period) + 1 < year) & _all_finite([previous]))
        try:
            (intercept, slope, momentum), n, _ = ols(train, "target", [value, previous])
            forecast = F.lit(float(intercept)) + F.col(value) * float(slope) + before * float(momentum)
        except SingularFit:
            n, forecast = train.count(), F.lit(None).cast("double")
        scored = pairs.where((F.col(period) + 1 == year) & (F.col("target") != 0))

        def error(guess: Column) -> Column:
            return F.avg(F.abs(guess - F.col("target")) / F.abs("target") * 100)

        reports.append(scored.agg(
            F.lit(year).cast("long").alias("target_year"), F.lit(n).cast("long").alias("training_rows"),
            F.count(F.lit(1)).alias("countries"), error(forecast).alias("model_error_pct"),
            error(F.col(value)).alias("naive_error_pct")))
    return reduce(DataFrame.unionByName, reports).where("countries > 0")


PROFILE_COLUMNS = [
    "log_pib_par_habitant",
    "Esperance_vie",
    "Acces_electricite",
    "Alphabetisation_adultes",
    "Chomage",
    "Inflation",
]


def country_profiles(features: DataFrame, recent_years: int = 10) -> DataFrame:
    """Per country: averages over its most recent feature rows."""
    w = Window.partitionBy("pays_code").orderBy(F.col("annee").desc())
    recent = features.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= recent_years)
    recent = recent.withColumn(
        "log_pib_par_habitant",
        F.when(F.col("PIB_par_habitant") > 0, F.log10("PIB_par_habitant")),
    )
    return recent.groupBy("pays_code").agg(
        F.max("pays_nom").alias("pays_nom"),
        F.count(F.lit(1)).alias("years"),
        *[F.avg(c).alias(c) for c in PROFILE_COLUMNS],
    )


def cluster_countries(features: DataFrame, k: int = 4, seed: int = 7, recent_years: int = 10) -> DataFrame:
    """K-means clusters of standardised country profiles; missing profile
    values are imputed with the column mean."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler

    profiles = country_profiles(features, recent_years)
    usable = list(PROFILE_COLUMNS)
    filled = [f"{c}_filled" for c in usable]
    present = profiles.where(F.col("log_pib_par_habitant").isNotNull())
    n = present.count()
    stages = [
        Imputer(inputCols=usable, outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster"),
    ]
    model = Pipeline(stages=stages).fit(present)
    return model.transform(present).select(
        "pays_code", "pays_nom", F.col("cluster").cast("int").alias("cluster"), "years", *PROFILE_COLUMNS
    )
