"""Reference SQL for point-in-time lookups and valuation metrics.

The lookups use DuckDB's ``ASOF JOIN`` (the Spark plan carries the latest
filing forward through a sorted union instead).  Ties at one acceptance time
are settled first, so the as-of match is unambiguous.
"""

from factorlake.functions.sqltext import with_views
from factorlake.operators.fundamentals_sql import FILING_LINES_SQL, FIRST_QUARTERS_SQL, RATIOS_BODY, TTM_BODY
from factorlake.sources.filings_sql import CLEAN_FILINGS_SQL
from factorlake.sources.prices_sql import CLEAN_PRICES_SQL

# Per (symbol, acceptance time) the quarterly filing with the later fiscal
# date, then the larger key, with its per-share ratios.
QUARTER_SIDE_SQL = """
SELECT * FROM (
  SELECT q.*, r.book_value_per_share, r.revenue_per_share,
         row_number() OVER (PARTITION BY q.symbol, q.accepted_date
                            ORDER BY q.fiscal_date DESC, q.financial_key DESC) AS rn
  FROM clean_filings q LEFT JOIN ratios r USING (financial_key)
  WHERE q.period_type IN ('Q1', 'Q2', 'Q3', 'Q4')
) WHERE rn = 1
"""

TTM_SIDE_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, accepted_date ORDER BY calculation_date DESC) AS rn
  FROM ttm
) WHERE rn = 1
"""

ATTACHED_SQL = """
SELECT p.symbol, p.date, p.company_key, p.close_price,
       q.financial_key, q.period_type, q.accepted_date AS q_accepted, q.eps_diluted AS q_eps,
       q.shares_outstanding AS q_shares, q.total_debt AS q_debt, q.cash_and_equivalents AS q_cash,
       q.book_value_per_share AS bvps, q.revenue_per_share AS rps,
       t.calculation_date, t.accepted_date AS t_accepted, t.ttm_revenue, t.ttm_net_income,
       t.ttm_operating_income, t.ttm_eps_diluted, t.ttm_dividends_paid,
       t.latest_shares_outstanding AS t_shares, t.latest_total_debt AS t_debt,
       t.latest_cash_and_equivalents AS t_cash
FROM clean_prices p
ASOF LEFT JOIN quarter_side q ON p.symbol = q.symbol AND CAST(p.date AS TIMESTAMP) >= q.accepted_date
ASOF LEFT JOIN ttm_side t ON p.symbol = t.symbol AND CAST(p.date AS TIMESTAMP) >= t.accepted_date
"""

POINT_IN_TIME_VIEWS = {
    "clean_prices": CLEAN_PRICES_SQL, "clean_filings": CLEAN_FILINGS_SQL,
    "first_quarters": FIRST_QUARTERS_SQL, "ttm": TTM_BODY, "lines": FILING_LINES_SQL, "ratios": RATIOS_BODY,
    "quarter_side": QUARTER_SIDE_SQL, "ttm_side": TTM_SIDE_SQL, "attached": ATTACHED_SQL,
}

ASOF_QUARTERLY_SQL = with_views(
    "SELECT symbol, date, financial_key, q_accepted AS accepted_date FROM attached", **POINT_IN_TIME_VIEWS)

ASOF_TTM_SQL = with_views(
    "SELECT symbol, date, calculation_date, t_accepted AS accepted_date FROM attached", **POINT_IN_TIME_VIEWS)

# Missing inputs count as 0; shares, debt and cash prefer the TTM record
# unless it is missing or 0; rounding is half-even to 2 places.
METRICS_BODY = """
SELECT symbol, date, company_key, financial_key, close_price, fiscal_period,
  CASE WHEN sized THEN round_even(c * s, 2) END AS market_cap,
  ev AS enterprise_value,
  CASE WHEN q_eps > 0 THEN round_even(c / q_eps, 2) END AS pe_ratio,
  CASE WHEN t_eps > 0 THEN round_even(c / t_eps, 2) END AS pe_ratio_ttm,
  CASE WHEN bvps > 0 THEN round_even(c / bvps, 2) END AS pb_ratio,
  CASE WHEN rps > 0 THEN round_even(c / rps, 2) END AS ps_ratio,
  CASE WHEN rev > 0 AND s > 0 THEN round_even(c / (rev / s), 2) END AS ps_ratio_ttm,
  CASE WHEN ev > 0 AND rps > 0 AND s > 0 THEN round_even(ev / (rps * s), 2) END AS ev_to_revenue,
  CASE WHEN ev > 0 AND rev > 0 THEN round_even(ev / rev, 2) END AS ev_to_revenue_ttm,
  CASE WHEN ev > 0 AND oi > 0 THEN round_even(ev / oi, 2) END AS ev_to_ebitda,
  CASE WHEN ev > 0 AND oi > 0 THEN round_even(ev / oi, 2) END AS ev_to_ebit,
  CASE WHEN c > 0 AND dv < 0 AND s > 0 THEN round_even(-dv / s / c * 100, 2) END AS dividend_yield,
  CASE WHEN ni > 0 AND dv < 0 THEN round_even(-dv / ni * 100, 2) END AS payout_ratio,
  CAST(NULL AS DOUBLE) AS peg_ratio
FROM (
  SELECT *, CASE WHEN sized THEN round_even(c * s + d - k, 2) END AS ev
  FROM (
    SELECT symbol, date, company_key, financial_key, close_price,
      coalesce(upper(nullif(period_type, '')), 'TTM') AS fiscal_period,
      coalesce(close_price, 0) AS c,
      coalesce(nullif(CAST(t_shares AS DOUBLE), 0), CAST(q_shares AS DOUBLE), 0) AS s,
      coalesce(nullif(t_debt, 0), q_debt, 0) AS d,
      coalesce(nullif(t_cash, 0), q_cash, 0) AS k,
      coalesce(q_eps, 0) AS q_eps, coalesce(ttm_eps_diluted, 0) AS t_eps,
      coalesce(bvps, 0) AS bvps, coalesce(rps, 0) AS rps,
      coalesce(ttm_revenue, 0) AS rev, coalesce(ttm_operating_income, 0) AS oi,
      coalesce(ttm_net_income, 0) AS ni, coalesce(ttm_dividends_paid, 0) AS dv,
      coalesce(close_price, 0) > 0
        AND coalesce(nullif(CAST(t_shares AS DOUBLE), 0), CAST(q_shares AS DOUBLE), 0) > 0 AS sized
    FROM attached
    WHERE financial_key IS NOT NULL OR calculation_date IS NOT NULL
  )
)
"""

METRICS_VIEWS = {**POINT_IN_TIME_VIEWS, "metrics": METRICS_BODY}

MARKET_METRICS_SQL = with_views(METRICS_BODY, **POINT_IN_TIME_VIEWS)


def over_metrics(body: str) -> str:
    return with_views(body, **METRICS_VIEWS)


MARKET_METRICS_ON_DATE_SQL = over_metrics("""
SELECT symbol, date, close_price, market_cap, enterprise_value, pb_ratio, dividend_yield, pe_ratio,
       pe_ratio_ttm, ps_ratio, ps_ratio_ttm, ev_to_revenue, ev_to_revenue_ttm
FROM metrics WHERE date = DATE '2025-12-31'
""")

MARKET_CAP_CATEGORY_SQL = over_metrics("""
SELECT symbol, date, market_cap,
  CASE WHEN market_cap IS NULL THEN NULL
       WHEN market_cap >= 200e9 THEN 'Mega' WHEN market_cap >= 10e9 THEN 'Large'
       WHEN market_cap >= 2e9 THEN 'Mid' WHEN market_cap >= 300e6 THEN 'Small'
       ELSE 'Micro' END AS category
FROM metrics
""")

RECENT_MARKET_METRICS_SQL = over_metrics("""
SELECT symbol, date, close_price, market_cap, pe_ratio_ttm, pb_ratio
FROM metrics
WHERE date >= DATE '2025-12-31' - 30 AND date <= DATE '2025-12-31'
ORDER BY symbol, date DESC
LIMIT 15
""")

PB_COVERAGE_BODY = """
SELECT symbol, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (WHERE pb_ratio IS NULL) AS null_pb,
       avg(pb_ratio) AS avg_pb, min(pb_ratio) AS min_pb, max(pb_ratio) AS max_pb
FROM metrics GROUP BY symbol
"""
PB_COVERAGE_SQL = over_metrics(PB_COVERAGE_BODY)

BOOK_TO_MARKET_RANGE_SQL = with_views("""
SELECT symbol,
  CASE WHEN max_pb > 0 THEN 1 / max_pb END AS bm_min,
  CASE WHEN min_pb > 0 THEN 1 / min_pb END AS bm_max,
  CASE WHEN avg_pb > 0 THEN 1 / avg_pb END AS bm_of_avg
FROM pb
""", **METRICS_VIEWS, pb=PB_COVERAGE_BODY)

MONTHLY_PE_SQL = over_metrics("""
SELECT symbol, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       avg(pe_ratio_ttm) AS avg_pe, min(pe_ratio_ttm) AS min_pe, max(pe_ratio_ttm) AS max_pe,
       count(*) AS days
FROM metrics WHERE pe_ratio_ttm IS NOT NULL
GROUP BY symbol, year(date), month(date)
""")

LATEST_PB_SQL = over_metrics("""
SELECT symbol, date, pb_ratio, close_price
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
      FROM metrics WHERE pb_ratio IS NOT NULL AND date <= DATE '2025-12-31')
WHERE rn = 1
""")

# Earnings and growth within 0.000001 of 0 count as 0.
PEG_RATIO_SQL = with_views("""
SELECT symbol, date, growth AS eps_growth, CASE WHEN close_price > 0 AND now > 0 AND growth >= 0.01 THEN close_price / now / growth END AS peg_ratio
FROM (SELECT *, CASE WHEN abs(g) <= 1e-6 THEN 0 ELSE g END AS growth
      FROM (SELECT *, CASE WHEN before > 0 THEN 100 * (now / before - 1) END AS g
            FROM (SELECT a.symbol, a.date, a.close_price, CASE WHEN abs(a.ttm_eps_diluted) <= 1e-6 THEN 0 ELSE a.ttm_eps_diluted END AS now,
                         CASE WHEN abs(p.ttm_eps_diluted) <= 1e-6 THEN 0 ELSE p.ttm_eps_diluted END AS before
                  FROM attached a LEFT JOIN ttm p ON p.symbol = a.symbol AND p.calculation_date = last_day(a.calculation_date - INTERVAL 12 MONTH)
                                                 AND p.accepted_date <= CAST(a.date AS TIMESTAMP)
                  WHERE a.financial_key IS NOT NULL OR a.calculation_date IS NOT NULL)))
""", **POINT_IN_TIME_VIEWS)
