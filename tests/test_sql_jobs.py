"""Every job that has DuckDB SQL stating its result matches it, on sf0.01 and on the odd rows."""

import importlib

import pytest

from seatline.plans.sql import available, load_sql
from tests.compare import duck, same_rows, spark_rows

MODULES = [
    "seatline.plans.flights",
    "seatline.plans.bookings",
    "seatline.plans.ingest",
    "seatline.plans.delivery",
    "seatline.plans.calls",
    "seatline.plans.inventory",
    "seatline.plans.marketplace",
]


def _job(name):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    return None


NAMES = [n for n in available() if _job(n) is not None]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf01, name):
    df = _job(name)(spark, sf01)
    same_rows(spark_rows(df), duck(sf01, load_sql(name)), columns=df.columns)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd, name):
    df = _job(name)(spark, odd)
    same_rows(spark_rows(df), duck(odd, load_sql(name)), columns=df.columns)
