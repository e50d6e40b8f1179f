"""The merge operators one by one, on small made-up tables."""

import re
from decimal import Decimal

from lodgeflow import schemas as S


def _staged(spark, rows):
    return spark.createDataFrame(rows, S.STAGED_SCHEMA)


def test_parse_typed_nulls_tokens_and_fails_on_junk(spark):
    import pytest

    from lodgeflow.operators.cleaning import parse_typed

    df = spark.createDataFrame([("7", "NA", "x"), ("", "4.50", "y")], "a string, b string, c string")
    rows = parse_typed(df, {"a": "bigint", "b": "decimal(4,2)"}).collect()
    assert [tuple(r) for r in rows] == [(7, None, "x"), (None, Decimal("4.50"), "y")]
    with pytest.raises(Exception):
        parse_typed(spark.createDataFrame([("seven",)], "a string"), {"a": "bigint"}).collect()
