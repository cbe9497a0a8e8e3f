"""The category lookup comes out of its CSV file as it was written."""

from __future__ import annotations

import os
import tempfile

import pytest

from panelspark.plans import models
from panelspark.sources import tables
from tests.builders import SEED, raw_frame, seed_frame


def write(text, name="seed.csv", encoding="utf-8"):
    path = os.path.join(tempfile.mkdtemp(prefix="seed-"), name)
    with open(path, "w", encoding=encoding, newline="") as file:
        file.write(text)
    return path


def rows(frame):
    return [tuple(r) for r in frame.collect()]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_nothing_is_lost(spark, ending):
    text = ending.join([
        "indicator_code,categorie", "A,economie", "A,economie", ' B ,"a ""quoted"", word"', 'C,""', "D,", '"E\nF",back\\slash\\',
        "007,2024-01-01", "é,  Santé", '"",x', "NULL,null", '"G","\\""tail"'])
    assert rows(tables.read_seed_csv(spark, write(text))) == [
        ("A", "economie"), ("A", "economie"), (" B ", 'a "quoted", word'), ("C", ""), ("D", None), ("E\nF", "back\\slash\\"),
        ("007", "2024-01-01"), ("é", "  Santé"), ("", "x"), ("NULL", "null"), ("G", '\\"tail')]


def test_a_byte_order_mark_is_no_part_of_the_header(spark):
    assert rows(tables.read_seed_csv(spark, write("indicator_code,categorie\nA,x\n", encoding="utf-8-sig"))) == [("A", "x")]


def test_the_dimension_reads_the_loaded_lookup(spark):
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    tables.load_seed(spark, write("\n".join(["indicator_code,categorie", *map(",".join, SEED)])), warehouse)
    stg = models.staging_long(raw_frame(spark))
    loaded = models.dim_indicator(stg, tables.read_seed(spark, warehouse))
    assert sorted(rows(loaded)) == sorted(rows(models.dim_indicator(stg, seed_frame(spark))))


def test_a_broken_file_keeps_the_old_rows(spark):
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    with pytest.raises(FileNotFoundError):
        tables.read_seed(spark, warehouse)
    tables.load_seed(spark, write("indicator_code,categorie\nA,x\n"), warehouse)
    for broken in ("code,categorie\nB,y\n", "indicator_code,categorie\nB,y,z\n"):
        with pytest.raises(Exception, match="(?i)csv|malformed"):
            tables.load_seed(spark, write(broken), warehouse)
    assert rows(tables.read_seed(spark, warehouse)) == [("A", "x")]
    tables.load_seed(spark, write("indicator_code,categorie\n"), warehouse)
    assert rows(tables.read_seed(spark, warehouse)) == []
