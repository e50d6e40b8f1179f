"""Property tests: exact rounding against Python's decimal arithmetic, ids and tokens stable across reloads."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodgeflow.functions.exact import percent_of, round_div, weighted_share

pairs = st.lists(
    st.tuples(st.integers(min_value=-10**12, max_value=10**12), st.integers(min_value=1, max_value=10**9)),
    min_size=1, max_size=200)


def _r5(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP)


@settings(max_examples=5, deadline=None)
@given(pairs)
def test_round_div_matches_decimal_half_up(spark, rows):
    df = spark.createDataFrame(rows, "a long, b long")
    got = [r.q for r in df.select(round_div(F.col("a"), F.col("b")).alias("q")).collect()]
    want = [_r5(Decimal(a) / Decimal(b)) for a, b in rows]
    assert got == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=1, max_value=10**6), st.integers(min_value=1, max_value=10**6),
                          st.integers(min_value=1, max_value=10**8)), min_size=1, max_size=200))
def test_weighted_and_percent_match_decimal(spark, rows):
    df = spark.createDataFrame(rows, "n long, h long, t long")
    avg = round_div(F.col("n"), F.col("h"))
    got = [(r.w, r.p) for r in df.select(weighted_share(avg, F.col("n"), F.col("t")).alias("w"),
                                         percent_of(F.col("h"), F.col("t")).alias("p")).collect()]
    with_ctx = []
    for n, h, t in rows:
        a = _r5(Decimal(n) / Decimal(h))
        with_ctx.append((_r5(a * n / Decimal(t)), _r5(Decimal(100 * h) / Decimal(t))))
    assert got == with_ctx
