"""Runnable jobs: one function per published query, taking (spark, data_dir).

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs that write
(appends, stored tables, published folders, stream sinks) write under a fresh
run folder inside the cluster's shared checkpoint folder and return what they
read back, so each call is self-contained and repeatable.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark import catalog
from panelspark import streaming
from panelspark.functions import row_fingerprint
from panelspark.operators import clean, history, learn, quality, stats
from panelspark.plans import analysis, jobs, mirror, models, replay, rollback
from panelspark.plans import ingest as ingest_plan
from panelspark.schema import RAW_COLUMNS, RAW_SCHEMA, RECORD_FIELDS
from panelspark.session import materialize, run_folder
from panelspark.sources import fetch, paths, sinks
from panelspark.sources import pages as page_ops
from panelspark.sources.tables import (
    conform_records,
    read_catalog,
    read_categories,
    read_json_records,
    read_pages,
    read_raw,
    table_path,
)

# Parameters of the published reports.
SNAPSHOT_AT = datetime(2023, 6, 30, 23, 59, 59, tzinfo=timezone.utc)
CHANGES_SINCE = datetime(2024, 6, 30, 23, 59, 59, tzinfo=timezone.utc)
REVISION_THRESHOLD_PCT = 50.0
# The last load up to this moment is the one taken back.
FAULTY_UNTIL = datetime(2024, 6, 30, 23, 59, 59, tzinfo=timezone.utc)
# End of the loads that the first of two releases is built from.
FIRST_RELEASE_UNTIL = datetime(2023, 12, 31, 23, 59, 59, tzinfo=timezone.utc)
QUARANTINE_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("reason", T.StringType())])


def _raw(spark: SparkSession, data_dir: str, check: bool = False) -> DataFrame:
    """The raw log read with its declared schema. ``check`` also compares every
    stored file's footer with it first (one extra job), as scans that feed
    an append or an explicit schema check do."""
    return read_raw(spark, table_path(data_dir, "raw_observations"), check=check)


def _categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_categories(spark, table_path(data_dir, "indicator_categories"), check=False)


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.staging_long(_raw(spark, data_dir))


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Overwrite a stored table in this run's warehouse folder and read it back."""
    location = paths.join(run_folder(spark, "warehouse"), name)
    sinks.overwrite(df, location)
    return spark.read.parquet(location)


# Models ---------------------------------------------------------------------


def staging_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each observation, invalid keys dropped, typed; also
    published as the view ``stg_indicateurs``."""
    return sinks.as_view(_staging(spark, data_dir), catalog.STAGING_VIEW)


def wide_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per country and year, one column per catalogue indicator; also
    published as the view ``int_indicateurs``."""
    return sinks.as_view(models.wide_panel(_staging(spark, data_dir)), catalog.WIDE_VIEW)


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, models.dim_country(_staging(spark, data_dir)), "dim_pays")


def dim_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, models.dim_year(_staging(spark, data_dir)), "dim_annee")


def dim_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = _staging(spark, data_dir)
    return _stored(spark, models.dim_indicator(stg, _categories(spark, data_dir)), "dim_indicateur")


def fact_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, models.fact_values(_staging(spark, data_dir)), "fact_valeurs")


def ml_features(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = models.wide_panel(_staging(spark, data_dir))
    return _stored(spark, models.ml_features(wide), "fct_indicateurs_ml")


# Checks ---------------------------------------------------------------------


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest observations with a NULL country code, year or indicator code."""
    return quality.find_nulls(_staging(spark, data_dir), ["pays_code", "annee", "indicateur_code"])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator codes occurring in more than one indicator-dimension row."""
    dim = models.dim_indicator(_staging(spark, data_dir), _categories(spark, data_dir))
    return quality.find_repeated(dim, "indicator_code")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of the indicator dimension outside the accepted list."""
    dim = models.dim_indicator(_staging(spark, data_dir), _categories(spark, data_dir))
    return quality.find_not_accepted(dim, "categorie", catalog.CATEGORIES)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose key has no row in its dimension, one row per broken key."""
    stg = materialize(_staging(spark, data_dir))
    fact = models.fact_values(stg)
    parents = {
        "pays_id": models.dim_country(stg),
        "annee_id": models.dim_year(stg),
        "indicateur_id": models.dim_indicator(stg, _categories(spark, data_dir)),
    }
    parts = [
        quality.find_orphans(fact, key, parent, key).select(
            "pays_id", "annee_id", "indicateur_id", "valeur", F.lit(key).alias("column_name")
        )
        for key, parent in parents.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact key combinations occurring more than once."""
    fact = models.fact_values(_staging(spark, data_dir))
    return quality.find_repeated_combination(fact, ["pays_id", "annee_id", "indicateur_id"])


def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series and records surviving page validation; fails when there is none."""
    records = page_ops.surviving_records(_pages(spark, data_dir))
    counts = records.agg(
        F.count_distinct("series").alias("series_with_records"),
        F.count(F.lit(1)).alias("records"),
    )
    row = counts.first()
    if not row["records"]:
        raise quality.CheckFailed("no series yielded a record")
    return counts


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27 declared tests over the built models, written as a table."""
    raw, categories = _raw(spark, data_dir), _categories(spark, data_dir)
    stg = materialize(models.staging_long(raw))
    tables = {
        "stg_indicateurs": stg,
        "int_indicateurs": models.wide_panel(stg),
        "dim_pays": models.dim_country(stg),
        "dim_annee": models.dim_year(stg),
        "dim_indicateur": models.dim_indicator(stg, categories),
        "fact_valeurs": models.fact_values(stg),
    }
    report = quality.evaluate(tables, models.DECLARED_CHECKS)
    return _stored(spark, report, "quality_report")


def invalid_key_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows the staging model drops for a missing code or year, with the reason."""
    return _stored(spark, clean.quarantine(_raw(spark, data_dir)), "quarantine")


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.label_conflicts(materialize(_staging(spark, data_dir)))


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.category_coverage(_staging(spark, data_dir), _categories(spark, data_dir))


def scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log with its declared schema; stored files of other types fail."""
    return _raw(spark, data_dir, check=True)


# Ingestion ------------------------------------------------------------------


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pages(spark, table_path(data_dir, "api_pages"), check=False)


def _run_raw(spark: SparkSession, data_dir: str, name: str) -> tuple[list[str], str, str]:
    """The raw log of one run: the stored log plus this run's appended loads,
    the folder receiving the appends, and the run folder."""
    folder = run_folder(spark, name)
    appended = paths.join(folder, "raw_observations")
    return [table_path(data_dir, "raw_observations"), appended], appended, folder


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every fetched record the raw log does not hold, stamped with
    one batch time; returns the appended rows."""
    sources, target, _ = _run_raw(spark, data_dir, "ingest")
    raw = read_raw(spark, *sources[:1], target=target)
    return ingest_plan.ingest(_pages(spark, data_dir), raw, target, catalog.PENDING_BATCH_TIME)


def windowed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest as the original loader did: only the newest 300,000 raw rows
    count as known."""
    sources, target, _ = _run_raw(spark, data_dir, "windowed-ingest")
    raw = read_raw(spark, *sources[:1], target=target)
    return ingest_plan.ingest(
        _pages(spark, data_dir), raw, target, catalog.PENDING_BATCH_TIME,
        history_limit=catalog.HISTORY_WINDOW_ROWS,
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_plan.ingest_counts(_pages(spark, data_dir), _raw(spark, data_dir))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_ops.reconcile_counts(_pages(spark, data_dir))


def validate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_ops.validate_pages(_pages(spark, data_dir))


def drop_failed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_ops.drop_failed_series(_pages(spark, data_dir))


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_ops.surviving_records(_pages(spark, data_dir))


def paged_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all pages of every catalogue series and save them.

    Here the service is answered by the saved responses of the last fetch
    run; pass :class:`panelspark.sources.fetch.HttpPages` to
    :func:`panelspark.sources.fetch.fetch_all_pages` for the live service.
    """
    catalog_df = read_catalog(spark, table_path(data_dir, "series_catalog"))
    service = fetch.SavedPages(_pages(spark, data_dir))
    fetched = fetch.fetch_all_pages(fetch.page_requests(catalog_df), service)
    return fetch.save_pages(fetched, paths.join(run_folder(spark, "fetch"), "api_pages"))


def resume_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages that a broken fetch run still lacks and request only those;
    the answers are stored beside a copy of the saved pages."""
    saved = _pages(spark, data_dir)
    catalog_df = read_catalog(spark, table_path(data_dir, "series_catalog"))
    lacking = materialize(page_ops.lacking_pages(saved, catalog_df))
    location = paths.join(run_folder(spark, "resume"), "api_pages")
    fetch.save_pages(saved, location)
    fetch.resume(lacking, fetch.SavedPages(saved), location)
    return lacking


def load_json_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fetched records through JSON with an inferred schema, cast
    them to the stored record schema, stamp and append them."""
    folder = run_folder(spark, "json-load")
    records_text = paths.join(folder, "records")
    surviving = page_ops.drop_failed_series(_pages(spark, data_dir))
    page_ops.record_json(surviving).write.mode("overwrite").text(records_text)
    inferred = read_json_records(spark, records_text)
    batch = materialize(
        ingest_plan.stamp_batch(conform_records(inferred), catalog.PENDING_BATCH_TIME)
    )
    sinks.append(batch, paths.join(folder, "raw_observations"))
    return batch


def rehash_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute every fingerprint with the canonical encoding and rewrite the log."""
    raw = _raw(spark, data_dir)
    rehashed = raw.withColumn("row_hash", row_fingerprint(RAW_SCHEMA)).select(*RAW_COLUMNS)
    return _stored(spark, rehashed, "raw_observations")


def recent_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_plan.recent_hashes(_raw(spark, data_dir), catalog.HISTORY_WINDOW_ROWS)


# Statistics over the latest observations -------------------------------------


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_quantiles(_staging(spark, data_dir), ["indicateur_code", "annee"], "valeur")


def approx_distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_distinct(_staging(spark, data_dir), ["indicateur_code"], "pays_code", "valeur")


def coverage_by_indicator_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.coverage(_staging(spark, data_dir), ["indicateur_code", "annee"], "pays_code", "valeur")


def country_year_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = models.wide_panel(_staging(spark, data_dir))
    return stats.filled_share(wide, ["pays_code", "annee"], catalog.MEASURES)


def year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.gaps(_staging(spark, data_dir), ["pays_code", "indicateur_code"], "annee")


def indicator_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.summary_stats(_staging(spark, data_dir), ["indicateur_code", "annee"], "valeur")


def top_countries_by_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    top = stats.top_k(_staging(spark, data_dir), ["indicateur_code", "annee"], "valeur", "pays_code", 5)
    return top.select("indicateur_code", "annee", "place", "pays_code", "pays_nom", "valeur")


def most_recent_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.most_recent(_staging(spark, data_dir), ["pays_code", "indicateur_code"], "annee", "valeur")


def growth_by_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.series_growth(_staging(spark, data_dir), ["pays_code", "indicateur_code"], "annee", "valeur")


def interpolated_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series with its missing years filled on a straight line."""
    return stats.interpolate(_staging(spark, data_dir), ["pays_code", "indicateur_code"], "annee", "valeur")


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every pair of indicators over the country-years they share."""
    return stats.correlations(materialize(_staging(spark, data_dir)), "indicateur_code", ["pays_code", "annee"], "valeur")


def suspect_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that break out of their own series, such as unit errors."""
    return stats.suspects(_staging(spark, data_dir), ["pays_code", "indicateur_code"], "annee", "valeur")


def star_join_report(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = materialize(_staging(spark, data_dir))
    return analysis.star_join_report(
        models.fact_values(stg), models.dim_year(stg), models.dim_indicator(stg, _categories(spark, data_dir))
    )


# Learning -------------------------------------------------------------------


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.ml_features(models.wide_panel(_staging(spark, data_dir)))


def growth_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of GDP-per-head growth on inflation and unemployment."""
    return learn.regression_table(_features(spark, data_dir), "croissance_pib_hab_pct", ["Inflation", "Chomage"])


def gdp_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-year GDP per head per country from a linear model of the feature table."""
    return learn.forecast(materialize(_features(spark, data_dir)))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the GDP forecast in past years, each trained on earlier years only."""
    return learn.backtest(_features(spark, data_dir), range(2011, 2024))


def training_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features as published at each year end, with next year's GDP per head as target."""
    return models.training_vintages(_raw(spark, data_dir))


def country_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means clusters of countries' recent development profiles."""
    return learn.cluster_countries(materialize(_features(spark, data_dir)))


# Raw-log history ------------------------------------------------------------


def history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every load through the windowed ingest; report re-inserted duplicates."""
    folder = paths.join(run_folder(spark, "replay"), "raw_observations")
    return replay.replay_loads(spark, _raw(spark, data_dir), folder, catalog.HISTORY_WINDOW_ROWS)


def country_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.name_history(_raw(spark, data_dir))


def series_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog_df = read_catalog(spark, table_path(data_dir, "series_catalog"))
    return analysis.series_freshness(catalog_df, _raw(spark, data_dir), _pages(spark, data_dir))


def compact_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated copies of a record; the compacted log becomes current only
    once fully written."""
    compacted = history.compact(_raw(spark, data_dir), RECORD_FIELDS).select(*RAW_COLUMNS)
    root = paths.join(run_folder(spark, "compact"), "raw_observations")
    sinks.publish(compacted, root)
    return read_raw(spark, sinks.current_location(spark, root))


def changes_since_load(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    before = models.staging_long(history.as_of(raw, CHANGES_SINCE))
    return analysis.changes_between(before, models.staging_long(raw))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.revision_summary(_raw(spark, data_dir))


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.value_changes(_raw(spark, data_dir))


def revision_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.large_changes(history.value_changes(_raw(spark, data_dir)), REVISION_THRESHOLD_PCT)


def missed_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    records = ingest_plan.fetched_records(_pages(spark, data_dir))
    return analysis.missed_reverts(records, _raw(spark, data_dir))


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.staging_long(history.as_of(_raw(spark, data_dir), SNAPSHOT_AT))


def load_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    surviving = page_ops.drop_failed_series(_pages(spark, data_dir))
    records = page_ops.explode_records(surviving, keep_position=False)
    return analysis.load_delta(records, surviving, _staging(spark, data_dir))


def mirror_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest observations brought fully in line with the pending fetch:
    reverted values are applied and withdrawn observations removed."""
    folder = run_folder(spark, "mirror")
    mirror.start_mirror(_staging(spark, data_dir), folder)
    mirror.apply_fetch(_pages(spark, data_dir), folder, run=1)
    return mirror.read_mirror(spark, folder)


def rollback_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the last load of the first half of 2024 out of the log and bring back the
    observations that it had replaced."""
    faulty = history.as_of(_raw(spark, data_dir), FAULTY_UNTIL).agg(F.max(F.unix_micros("inserted_at"))).first()[0]
    folder = run_folder(spark, "rollback")
    rollback.store(_raw(spark, data_dir), folder)
    return rollback.take_out(spark, folder, -1 if faulty is None else faulty)


def batch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.exact_copies(_raw(spark, data_dir))


def reinserted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.reinserted(_raw(spark, data_dir))


def load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.load_volume(_raw(spark, data_dir))


# Whole runs -----------------------------------------------------------------


def rebuild_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild, check and publish every model from the current raw log."""
    result = jobs.rebuild(_raw(spark, data_dir), _categories(spark, data_dir), run_folder(spark, "warehouse"))
    return result.tables


def guarded_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release two builds into one warehouse: the log up to the end of 2023 with a
    repaired category lookup, then the whole log with the lookup as it stands."""
    raw, categories = _raw(spark, data_dir), _categories(spark, data_dir)
    first = (history.as_of(raw, FIRST_RELEASE_UNTIL), models.repaired_categories(categories))
    return jobs.release_in_turn([first, (raw, categories)], run_folder(spark, "releases"))


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pending fetch, then rebuild, check and publish every model. The row
    counts are returned even when a check fails; ``plans.jobs.refresh`` then ends in
    failure unless told otherwise."""
    sources, target, folder = _run_raw(spark, data_dir, "refresh")
    result = jobs.refresh(_pages(spark, data_dir), sources[:1], target, _categories(spark, data_dir),
                          paths.join(folder, "warehouse"), catalog.PENDING_BATCH_TIME, must_pass=False)
    return result.tables


def publish_features_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feature table as a folder partitioned by year, switched
    atomically, and return it read back."""
    features = _features(spark, data_dir)
    root = paths.join(run_folder(spark, "features"), "fct_indicateurs_ml")
    sinks.publish(features, root, partition_by=["annee"])
    stored = spark.read.schema(features.schema).parquet(sinks.current_location(spark, root))
    return stored.select(*features.columns)


def upsert_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pending fetch and merge the new rows into a stored staging
    table, writing only the keys that the fetch touches."""
    sources, target, folder = _run_raw(spark, data_dir, "upsert")
    table = paths.join(folder, "stg_indicateurs")
    raw = read_raw(spark, *sources[:1], target=target)
    jobs.merge_into_staging(raw, table, part=0)
    batch = ingest_plan.ingest(_pages(spark, data_dir), raw, target, catalog.PENDING_BATCH_TIME)
    jobs.merge_into_staging(batch, table, part=1)
    return jobs.read_staging_table(spark, table)


# Streams --------------------------------------------------------------------


def _stream_run(spark: SparkSession, name: str) -> tuple[str, str, str]:
    """Sink, checkpoint and run folder of one streaming run."""
    folder = run_folder(spark, name)
    return paths.join(folder, "out"), paths.join(folder, "checkpoint"), folder


def stream_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _stream_run(spark, "stream-upsert")[:2]
    stream = streaming.read_raw_stream(spark, table_path(data_dir, "raw_observations"))
    streaming.run_until_caught_up(streaming.latest_upsert_stream(stream, table, checkpoint))
    return jobs.read_staging_table(spark, table)


def stream_fingerprint_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _stream_run(spark, "stream-fingerprints")[:2]
    stream = streaming.read_raw_stream(spark, table_path(data_dir, "raw_observations"))
    streaming.run_until_caught_up(streaming.fingerprint_stream(stream, table, checkpoint))
    return sinks.newest_rows(sinks.read_parts(spark, table), ["row_hash"])


def stream_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _stream_run(spark, "stream-daily")[:2]
    stream = streaming.read_raw_stream(spark, table_path(data_dir, "raw_observations"))
    streaming.run_until_caught_up(streaming.daily_counts_stream(stream, table, checkpoint))
    return sinks.newest_rows(sinks.read_parts(spark, table), ["window_start"])


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, checkpoint, folder = _stream_run(spark, "stream-alerts")
    values = paths.join(folder, "values")
    stream = streaming.read_raw_stream(spark, table_path(data_dir, "raw_observations"))
    streaming.run_until_caught_up(
        streaming.revision_alert_stream(stream, values, sink, checkpoint, REVISION_THRESHOLD_PCT)
    )
    return streaming.current_alerts(spark, sink)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, checkpoint = _stream_run(spark, "stream-quarantine")[:2]
    stream = streaming.read_raw_stream(spark, table_path(data_dir, "raw_observations"))
    streaming.run_until_caught_up(streaming.quarantine_stream(stream, sink, checkpoint))
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(sink)


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest saved pages as a stream into this run's part of the raw log."""
    sources, target, folder = _run_raw(spark, data_dir, "stream-pages")
    pages = streaming.read_page_stream(spark, table_path(data_dir, "api_pages"))
    streaming.run_until_caught_up(streaming.page_ingest_stream(pages, sources[:1], target, paths.join(folder, "checkpoint")))
    return read_raw(spark, target=target)
