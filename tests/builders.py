"""Small made-up inputs built by the tests; every value here is invented."""

from __future__ import annotations

import hashlib
import json
from datetime import datetime, timezone

from panelspark.schema import PAGE_SCHEMA, RAW_SCHEMA

B1 = datetime(2024, 1, 1, tzinfo=timezone.utc)
B2 = datetime(2024, 2, 1, tzinfo=timezone.utc)


def raw_row(code, name, date, indicator, value, batch, row_hash=None, unit="", status="", decimal=0):
    ind = (indicator, f"Indicator {indicator}") if indicator is not None else None
    key = f"{code}|{date}|{indicator}|{value}|{batch.isoformat()}"
    return (
        ind,
        ("X", name),
        code,
        date,
        value,
        unit,
        status,
        decimal,
        row_hash or hashlib.sha256(key.encode()).hexdigest(),
        batch,
    )


# The golden input: purposes in the comments of each line.
GOLDEN = [
    raw_row("AAA", "Alpha", "1999", "NY.GDP.PCAP.CD", 80.0, B1),  # before the range
    raw_row("AAA", "Alpha", "2000", "NY.GDP.PCAP.CD", 100.0, B1),  # lower bound
    raw_row("AAA", "Alpha", "2001", "NY.GDP.PCAP.CD", 140.0, B1),  # replaced
    raw_row("AAA", "Alpha", "2001", "NY.GDP.PCAP.CD", 125.0, B2),  # newest wins
    raw_row("AAA", "Alpha", "2002", "NY.GDP.PCAP.CD", 130.0, B1),  # replaced by NULL
    raw_row("AAA", "Alpha", "2002", "NY.GDP.PCAP.CD", None, B2),  # newer NULL wins
    raw_row("AAA", "Alpha", "2003", "NY.GDP.PCAP.CD", 150.0, B1),  # lag NULL
    raw_row("AAA", "Alpha", "2005", "NY.GDP.PCAP.CD", 75.0, B1),  # lag crosses gap
    raw_row("AAA", "Alpha", "2001", "SH.XPD.CHEX.GD.ZS", 12.5, B1),  # ratio
    raw_row("AAA", "Alpha", "2001", "SE.XPD.TOTL.GD.ZS", 5.0, B1),  # ratio
    raw_row("BBB", "Bêta", "2022", "NY.GDP.PCAP.CD", 0.0, B1),  # zero kept
    raw_row("BBB", "Bêta", "2023", "NY.GDP.PCAP.CD", 50.0, B1),  # zero divisor
    raw_row("BBB", "Bêta", "2024", "NY.GDP.PCAP.CD", 60.0, B1),  # after range
    raw_row("BBB", "Bêta", "2023", "SL.UEM.TOTL.ZS", 7.5, B1),  # no lookup row
    raw_row("CCC", "Gamma", "2010", "SP.POP.TOTL", None, B1),  # member without fact
    raw_row("CCC", "Gamma", "2011", "XX.UNLISTED", 9.0, B1),  # outside pivot list
    raw_row("", "Aggregate", "2001", "NY.GDP.PCAP.CD", 1.0, B1),  # empty code
    raw_row(None, "Unknown", "2001", "NY.GDP.PCAP.CD", 2.0, B1),  # NULL code
    raw_row("AAA", "Alpha", None, "NY.GDP.PCAP.CD", 3.0, B1),  # NULL date
]

SEED = [
    ("NY.GDP.MKTP.CD", "economie"),
    ("NY.GDP.PCAP.CD", "economie"),
    ("FP.CPI.TOTL.ZG", "economie"),
    ("SP.POP.TOTL", "demographie"),
    ("SP.DYN.CBRT.IN", "demographie"),
    ("SP.DYN.LE00.IN", "sante"),
    ("SH.XPD.CHEX.GD.ZS", "sante"),
    ("SE.ADT.LITR.ZS", "education"),
    ("SE.SEC.ENRR", "education"),
    ("SE.PRM.CMPT.ZS", "education"),
    ("SE.XPD.TOTL.GD.ZS", "education"),
    ("EG.ELC.ACCS.ZS", "environnement"),
    ("EN.ATM.CO2E.PC", "environnement"),
]


def raw_frame(spark, rows=GOLDEN):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def seed_frame(spark, rows=SEED):
    return spark.createDataFrame(rows, "indicator_code string, categorie string")


def record(code, date, indicator, value, name="Name"):
    return {
        "indicator": {"id": indicator, "value": f"Indicator {indicator}"},
        "country": {"id": "X", "value": name},
        "countryiso3code": code,
        "date": date,
        "value": value,
        "unit": "",
        "obs_status": "",
        "decimal": 0,
    }


def body(records, total=None, pages=1, page=1, reorder=False):
    meta = {"page": page, "pages": pages, "per_page": 50, "total": total if total is not None else len(records)}
    recs = [dict(reversed(list(r.items()))) for r in records] if reorder else records
    return json.dumps([meta, recs])


def page_frame(spark, rows):
    """rows: (series, page, status, body)."""
    t = datetime(2025, 1, 6, 4, 0, tzinfo=timezone.utc)
    return spark.createDataFrame([(s, p, st, b, t) for s, p, st, b in rows], PAGE_SCHEMA)
