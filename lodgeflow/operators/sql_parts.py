"""Shared pieces of the reference SQL the tests run in DuckDB against the same tables.

The SQL states each result independently of the Spark code. DuckDB divides
decimals as doubles, so exact rounding is written in integer units, just as
in ``lodgeflow.functions.exact``.
"""

from __future__ import annotations

from lodgeflow import schemas as S


def r_div(num: str, den: str, scale: int = 5, num_scale: int = 0) -> str:
    """SQL for ``num * 10**-num_scale / den`` rounded half away from zero, as ``DECIMAL(18, scale)``."""
    n = f"(CAST({num} AS HUGEINT) * {10**scale})"
    d = f"(CAST({den} AS HUGEINT) * {10**num_scale})"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    unit = "0." + "0" * (scale - 1) + "1"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(CAST({signed} AS DECIMAL(38,0)) "
        f"* CAST('{unit}' AS DECIMAL({scale + 1},{scale})) AS DECIMAL(18,{scale})) END)"
    )


def units(value: str, scale: int) -> str:
    """A decimal with ``scale`` places as an integer count of its units."""
    return f"CAST({value} * {10**scale} AS HUGEINT)"


def weighted(avg_d5: str, n: str, total: str) -> str:
    return r_div(f"{units(avg_d5, 5)} * {n}", total, 5, 5)


def mean_cents(total: str, n: str) -> str:
    return r_div(units(total, 2), n, 5, 2)


def percent(part: str, whole: str) -> str:
    return r_div(f"100 * CAST({part} AS HUGEINT)", whole)


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


MISSING_LIST = _sql_list(S.MISSING_TOKENS)
ROOM_LIST = _sql_list(S.ROOM_TYPES)


def present(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} NOT IN ({MISSING_LIST}))"


ALL_PRESENT = " AND ".join(present(c) for c in S.RAW_FIELDS)

# Clean rows of every landed file, then each listing's effective row per snapshot.
CLEAN_CTES = f"""
typed AS (
  SELECT CAST(id AS BIGINT) AS listing_id, CAST(host_id AS BIGINT) AS host_id,
         neighbourhood_cleansed AS neighbourhood_name, room_type,
         CAST(minimum_nights AS INTEGER) AS minimum_nights,
         CAST(review_scores_rating AS DECIMAL(38,18)) AS rating_exact,
         snapshot_date, source_file, CAST(source_line AS BIGINT) AS source_line
  FROM listing_snapshot_rows
  WHERE {ALL_PRESENT}
),
clean AS (
  SELECT listing_id, host_id, neighbourhood_name, room_type, minimum_nights,
         CAST(rating_exact AS DECIMAL(4,2)) AS review_scores_rating,
         snapshot_date, source_file, min(source_line) AS source_line
  FROM typed
  WHERE room_type IN ({ROOM_LIST}) AND minimum_nights <> 0 AND rating_exact >= 1 AND rating_exact <= 5
  GROUP BY source_file, snapshot_date, listing_id, host_id, neighbourhood_name, room_type, minimum_nights, rating_exact
),
eff AS (
  SELECT snapshot_date, listing_id, host_id, neighbourhood_name, room_type, minimum_nights, review_scores_rating
  FROM clean
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, listing_id ORDER BY source_line DESC, source_file DESC) = 1
)"""
