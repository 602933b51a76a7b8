"""Builders for the DuckDB SQL that tests compare the operators with.

DuckDB runs each statement over views named after the landed tables
(``observations``, ``stations``, ``delivered_lines``). The helpers spell the
same exact-rounding rules as ``weatherlab.functions.numbers`` in SQL.
"""

from __future__ import annotations


def hundredths(expr: str) -> str:
    return f"CAST(round(({expr}) * 100) AS BIGINT)"


def div_half_up(num: str, den: str) -> str:
    """Integer ``num / den`` rounded half away from zero (``den`` > 0)."""
    return f"(sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den}))))"


def mean_2dp(sum_hundredths: str, count: str) -> str:
    return (
        f"CASE WHEN ({count}) > 0 THEN "
        f"CAST({div_half_up(sum_hundredths, count)} AS DOUBLE) / 100 END"
    )


def total_2dp(sum_hundredths: str) -> str:
    return f"CAST({sum_hundredths} AS DOUBLE) / 100"


def percentage_2dp(part: str, whole: str) -> str:
    return (
        f"CASE WHEN ({whole}) > 0 THEN "
        f"CAST({div_half_up(f'({part}) * 10000', whole)} AS DOUBLE) / 100 END"
    )


def season(month: str) -> str:
    return (
        f"CASE WHEN {month} IN (9, 10, 11, 12, 1, 2, 3) THEN 'September-March' "
        f"WHEN {month} IS NOT NULL THEN 'April-August' END"
    )


def week_of_month(date: str) -> str:
    return f"CAST((day({date}) - 1) // 7 + 1 AS INTEGER)"


def with_current(current_sql: str, body: str) -> str:
    return f"WITH current AS ({current_sql})\n{body}"
