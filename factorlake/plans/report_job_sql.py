"""Reference SQL for the factor report at 2025-12-31 and the reports on its
matrix."""

from factorlake.functions.sqltext import with_views
from factorlake.operators.technical_sql import AS_OF, momentum_body, rsi_body, window_sql
from factorlake.operators.valuation_sql import METRICS_VIEWS
from factorlake.operators.value_sql import book_to_market_body
from factorlake.sources.companies_sql import ACTIVE_UNIVERSE_SQL

REPORT_LOOKBACK_DAYS = 730

REPORT_MATRIX_SQL = f"""
SELECT u.symbol, m.value AS momentum_12_1, r.value AS rsi_14,
       CASE WHEN b.pb > 0 THEN 1 / b.pb END AS book_to_market
FROM universe u
LEFT JOIN mom m USING (symbol)
LEFT JOIN rsi r USING (symbol)
LEFT JOIN (SELECT symbol, arg_max(pb_ratio, date) AS pb FROM metrics
           WHERE pb_ratio IS NOT NULL AND date <= DATE '{AS_OF}' GROUP BY symbol) b USING (symbol)
"""

LABELLED_SQL = """
SELECT *,
  CASE WHEN rsi_14 IS NULL THEN 'No data' WHEN rsi_14 > 70 THEN 'Overbought'
       WHEN rsi_14 < 30 THEN 'Oversold' WHEN rsi_14 > 60 THEN 'Strong' WHEN rsi_14 < 40 THEN 'Weak'
       ELSE 'Neutral' END AS rsi_label,
  CASE WHEN book_to_market IS NULL THEN 'No data' WHEN book_to_market > 1 THEN 'Deep Value'
       WHEN book_to_market > 0.5 THEN 'Value' WHEN book_to_market > 0.2 THEN 'Neutral'
       ELSE 'Growth' END AS value_label,
  nullif(concat_ws(', ',
    CASE WHEN momentum_12_1 > 0.2 AND rsi_14 > 70 THEN 'Strong momentum + Overbought'
         WHEN momentum_12_1 < -0.1 AND rsi_14 < 30 THEN 'Weak momentum + Oversold' END,
    CASE WHEN book_to_market < 0.05 THEN 'Growth' WHEN book_to_market > 0.5 THEN 'Value' END), '') AS tags
FROM matrix
"""

_VIEWS = {**METRICS_VIEWS, "win": window_sql(AS_OF, REPORT_LOOKBACK_DAYS), "mom": momentum_body(AS_OF),
          "rsi": rsi_body(AS_OF), "universe": ACTIVE_UNIVERSE_SQL, "matrix": REPORT_MATRIX_SQL,
          "labelled": LABELLED_SQL}


def over_report(body: str) -> str:
    return with_views(body, **_VIEWS)


FACTOR_REPORT_SQL = over_report("""
SELECT symbol, momentum_12_1, rsi_14, book_to_market, rsi_label, value_label, tags FROM labelled
""")

EXPORT_FACTOR_CSV_SQL = over_report("SELECT symbol, momentum_12_1, rsi_14, book_to_market FROM matrix")

CROSS_FACTOR_SCREEN_SQL = over_report("SELECT symbol, tags FROM labelled WHERE tags IS NOT NULL")

FACTOR_QUALITY_REPORT_SQL = over_report("""
SELECT factor_name, count(v) AS non_null, count(v) * 100.0 / count(*) AS non_null_pct,
       min(v) AS min, max(v) AS max, avg(v) AS mean, stddev_samp(v) AS std,
       count(v) = 0 AS all_null,
       count(*) FILTER (WHERE (factor_name = 'rsi_14' AND (v < 0 OR v > 100))
                           OR (factor_name = 'book_to_market' AND v < 0)
                           OR (factor_name = 'momentum_12_1' AND abs(v) > 2)) AS out_of_range
FROM (SELECT factor_name, CASE WHEN isfinite(v) THEN v END AS v
      FROM matrix UNPIVOT INCLUDE NULLS (v FOR factor_name IN (momentum_12_1, rsi_14, book_to_market)))
GROUP BY factor_name
""")

FACTOR_SANITY_CHECKS_SQL = over_report("""
SELECT coalesce(bool_and(momentum_12_1 BETWEEN -1 AND 5), true) AS mom_in_range,
       coalesce(bool_or(momentum_12_1 > 3), false) AS mom_any_above_3,
       coalesce(bool_or(momentum_12_1 < -0.5), false) AS mom_any_below_neg_half,
       coalesce(bool_and(rsi_14 BETWEEN 0 AND 100), true) AS rsi_in_range,
       coalesce(bool_or(rsi_14 > 90), false) AS rsi_any_above_90,
       coalesce(bool_or(rsi_14 < 10), false) AS rsi_any_below_10,
       coalesce(bool_and(book_to_market > 0), true) AS bm_all_positive,
       coalesce(bool_and(book_to_market < 1), true) AS bm_all_below_1,
       coalesce(bool_or(book_to_market > 0.5), false) AS bm_any_above_half,
       count(*) FILTER (WHERE book_to_market < 0.1) AS bm_count_below_tenth
FROM matrix
""")

# Pairs over rows where both factors are finite; only when 3 rows have all.
FACTOR_CORRELATION_SQL = over_report("""
SELECT a.factor_name AS factor_a, b.factor_name AS factor_b,
       round_even(corr(a.v, b.v), 3) AS corr
FROM (SELECT symbol, factor_name, v FROM matrix
      UNPIVOT (v FOR factor_name IN (momentum_12_1, rsi_14, book_to_market))) a
JOIN (SELECT symbol, factor_name, v FROM matrix
      UNPIVOT (v FOR factor_name IN (momentum_12_1, rsi_14, book_to_market))) b USING (symbol)
WHERE (SELECT count(*) FROM matrix WHERE momentum_12_1 IS NOT NULL AND rsi_14 IS NOT NULL
       AND book_to_market IS NOT NULL) >= 3
GROUP BY a.factor_name, b.factor_name
""")

_RSI_LABEL = """CASE WHEN v IS NULL THEN 'No data' WHEN v > 70 THEN 'Overbought' WHEN v < 30 THEN 'Oversold'
       WHEN v > 60 THEN 'Strong' WHEN v < 40 THEN 'Weak' ELSE 'Neutral' END"""
_VALUE_LABEL = """CASE WHEN v IS NULL THEN 'No data' WHEN v > 1 THEN 'Deep Value' WHEN v > 0.5 THEN 'Value'
       WHEN v > 0.2 THEN 'Neutral' ELSE 'Growth' END"""

# Labels of the daily-run definitions: RSI over 378 days, latest P/B.
RSI_SIGNAL_SQL = with_views(f"""
SELECT symbol, v AS rsi, {_RSI_LABEL} AS label
FROM (SELECT u.symbol, r.value AS v FROM universe u LEFT JOIN rsi r USING (symbol))
""", **METRICS_VIEWS, win=window_sql(AS_OF), rsi=rsi_body(AS_OF), universe=ACTIVE_UNIVERSE_SQL)

VALUE_STYLE_SQL = with_views(f"""
SELECT symbol, v AS book_to_market, {_VALUE_LABEL} AS label
FROM (SELECT u.symbol, b.value AS v FROM universe u LEFT JOIN bm b USING (symbol))
""", **METRICS_VIEWS, bm=book_to_market_body(AS_OF), universe=ACTIVE_UNIVERSE_SQL)
