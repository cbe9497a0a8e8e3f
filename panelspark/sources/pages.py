"""Saved page responses: validation, failed-series handling and record decoding.

A page body is parsed once into a VARIANT column; every check and the record
extraction are variant expressions over it, evaluated by the JVM, so no page text
goes through Python. A valid body is the JSON array ``[metadata, records]`` whose
metadata object holds the key ``total`` (its value may be null) and whose
second element is an array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.schema import RECORD_FIELDS, RECORD_SCHEMA

# Error kinds, in the order they are tested.
TRANSPORT = "transport"
HTTP_STATUS = "http_status"
NOT_JSON = "not_json"
WRONG_SHAPE = "wrong_shape"

_PARSED, _ERROR, _RECORDS = "_parsed", "_error", "_records"


def parse_body(body: Column) -> Column:
    """The body as a variant, NULL unless all of it is one JSON value.

    JSON parsers stop after the first value. So the body must also be the first of
    two elements of an array and the only value of an object: text that closes the
    one too early breaks the other.
    """
    inside_array = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    inside_object = F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}"))) == F.array(F.lit("body"))
    return F.when(inside_array & inside_object, F.try_parse_json(body))


def _records_array(v: Column) -> Column:
    return F.try_variant_get(v, "$[1]", "array<variant>")


def _first_error(status: Column, body: Column, v: Column, records: Column) -> Column:
    has_total = F.try_variant_get(v, "$[0].total", "variant").isNotNull()
    return (
        F.when(status.isNull(), F.lit(TRANSPORT))
        .when(status != 200, F.lit(HTTP_STATUS))
        .when(body.isNull() | v.isNull(), F.lit(NOT_JSON))
        .when(~has_total | records.isNull(), F.lit(WRONG_SHAPE))
    )


def page_error(status: Column, body: Column) -> Column:
    """The first error kind that applies to one page, NULL for a valid page."""
    v = parse_body(body)
    return _first_error(status, body, v, _records_array(v))


def checked(pages: DataFrame) -> DataFrame:
    """The pages with three more columns: the parsed body, the error kind (NULL when
    valid) and the records of a valid page. Bodies of failed requests aren't parsed."""
    status, body = F.col("status"), F.col("body")
    parsed = pages.withColumn(_PARSED, F.when(status == 200, parse_body(body)))
    found = parsed.withColumn(_RECORDS, _records_array(F.col(_PARSED)))
    return found.withColumn(_ERROR, _first_error(status, body, F.col(_PARSED), F.col(_RECORDS)))


def validate_pages(pages: DataFrame) -> DataFrame:
    """One row per page: series, page, fetched_at, error kind (NULL when valid)
    and the number of records of a valid page."""
    records = F.when(F.col(_ERROR).isNull(), F.size(_RECORDS).cast("long"))
    return checked(pages).select("series", "page", "fetched_at", F.col(_ERROR).alias("error"), records.alias("records"))


def failed_series(pages: DataFrame) -> DataFrame:
    """Distinct series having at least one bad page."""
    return checked(pages).where(F.col(_ERROR).isNotNull()).select("series").distinct()


def drop_failed_series(pages: DataFrame) -> DataFrame:
    """Pages of series with no bad page; one bad page discards its whole series,
    earlier good pages included.

    The failed-series list has one row per series, so the anti-join is cheap;
    Spark broadcasts it when its measured size allows.
    """
    return pages.join(failed_series(pages), on="series", how="left_anti")


def explode_records(pages: DataFrame, keep_position: bool = True) -> DataFrame:
    """One typed row per record of the given pages, which must be valid ones of
    surviving series.

    Records are decoded from the variant straight into the record schema: keys
    match by name in any order, missing keys and JSON nulls become NULL, other
    keys are ignored and escapes are resolved by the JSON parser.
    """
    v = F.try_parse_json("body")
    exploded = pages.select(
        "series",
        "page",
        F.posexplode(F.coalesce(_records_array(v), F.array().cast("array<variant>"))).alias("pos", "rec"),
    )
    typed = F.try_variant_get(F.col("rec"), "$", RECORD_SCHEMA.simpleString())
    out = exploded.select(
        "series", "page", F.col("pos").cast("long").alias("pos"), typed.alias("r")
    ).select("series", "page", "pos", *[F.col("r").getField(f).alias(f) for f in RECORD_FIELDS])
    return out if keep_position else out.drop("series", "page", "pos")


def surviving_records(pages: DataFrame) -> DataFrame:
    """The records of every valid page of series without a bad page."""
    return explode_records(drop_failed_series(pages))


def reconcile_counts(pages: DataFrame) -> DataFrame:
    """Per series: failure flag, valid pages, records received, the announced
    total of the lowest-numbered valid page that has a non-null total, and
    whether a surviving series received another number of records."""
    valid = F.col(_ERROR).isNull()
    per_page = checked(pages).select(
        "series",
        "page",
        "fetched_at",
        valid.alias("valid"),
        F.when(valid, F.size(_RECORDS).cast("long")).alias("n"),
        F.when(valid, F.try_variant_get(F.col(_PARSED), "$[0].total", "bigint")).alias("total"),
    )
    summary = per_page.groupBy("series").agg(
        F.bool_or(~F.col("valid")).alias("failed"),
        F.count_if(F.col("valid")).cast("long").alias("valid_pages"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("records_received"),
        # Lowest page first; two saved copies of one page are ordered by fetch
        # time, so a page received twice announces what it said first.
        F.min_by(
            "total",
            F.when(F.col("total").isNotNull(), F.struct("page", "fetched_at", (-F.col("total")).alias("t"))),
        ).alias("announced_total"),
    )
    return summary.select(
        "series",
        "failed",
        "valid_pages",
        "records_received",
        "announced_total",
        (
            ~F.col("failed")
            & F.col("announced_total").isNotNull()
            & (F.col("announced_total") != F.col("records_received"))
        ).alias("mismatch"),
    )


def with_announced(pages: DataFrame) -> DataFrame:
    """The pages with the number of pages that each valid one announces for its
    series (column ``announced``): 1 if it names none, NULL for a bad page."""
    announced = F.coalesce(F.try_variant_get(F.col(_PARSED), "$[0].pages", "bigint"), F.lit(1))
    return checked(pages).withColumn("announced", F.when(F.col(_ERROR).isNull(), announced)).drop(_PARSED, _ERROR, _RECORDS)


def page_counts(pages: DataFrame) -> DataFrame:
    """Per series the number of pages it announces: the greatest ``pages`` of its
    valid pages, where a missing one counts as 1."""
    return with_announced(pages).groupBy("series").agg(
        F.greatest(F.max("announced"), F.lit(1)).cast("long").alias("pages"))


def lacking_pages(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Runs of announced pages of which no valid copy was saved, for every active
    series of the catalogue and every series with a saved page."""
    active = catalog.where("active").select(F.col("series_code").alias("series"), F.lit(1).cast("long").alias("pages"))
    counts = page_counts(pages).unionByName(active).groupBy("series").agg(F.max("pages").alias("pages"))
    saved = checked(pages).where(F.col(_ERROR).isNull()).select("series", "page").distinct()
    inside = saved.join(counts, "series").where(F.col("page").between(1, F.col("pages"))).select("series", "page")
    # A run ends before each saved page, and before the page after the last.
    ends = inside.unionByName(counts.select("series", (F.col("pages") + 1).alias("page")))
    previous = F.coalesce(F.lag("page").over(Window.partitionBy("series").orderBy("page")), F.lit(0))
    return (ends.withColumn("from_page", previous + 1).where("from_page < page")
            .select("series", "from_page", (F.col("page") - 1).alias("to_page"),
                    (F.col("page") - F.col("from_page")).alias("lacking_pages")))


def valid_records(pages: DataFrame) -> DataFrame:
    """The records of valid pages as variants, of whatever shape (column ``record``)."""
    return checked(pages).where(F.col(_ERROR).isNull()).select(F.explode(_RECORDS).alias("record"))


def record_json(pages: DataFrame) -> DataFrame:
    """One JSON text per record of valid pages (column ``value``), for loaders
    that infer the record schema from the data."""
    return valid_records(pages).select(F.to_json("record").alias("value"))
