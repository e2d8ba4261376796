"""Reference SQL (DuckDB dialect) for the total-curve jobs, written independently of the
DataFrame plans so tests can compare the two.  Tables are views named as the tables."""

# Weekly Monday series before the cut-off Monday 2024-12-16, checked, with positions and trend.
_TOTAL_TREND = """
WITH w AS (
  SELECT begin_of_week, coalesce(sum(qty_capped), 0) AS s, coalesce(sum(num_instock_items), 0) AS st
  FROM demand_weeks
  WHERE begin_of_week < DATE '2024-12-16' AND isodow(begin_of_week) = 1
  GROUP BY begin_of_week
), v AS (
  SELECT *, {value} AS y FROM w
), chk AS (
  SELECT *, count(*) OVER () AS n,
         date_diff('day', min(begin_of_week) OVER (), max(begin_of_week) OVER ()) / 7 + 1 AS span,
         sum(CASE WHEN y IS NULL OR isnan(y) THEN 1 ELSE 0 END) OVER () AS bad
  FROM v
), ser AS (
  SELECT begin_of_week, y, n, row_number() OVER (ORDER BY begin_of_week) - 1 AS t
  FROM chk WHERE n >= 104 AND span = n AND bad = 0
), ma AS (
  SELECT *, CASE WHEN t >= 26 AND t <= n - 27 THEN
      (sum(y) OVER (ORDER BY t ROWS BETWEEN 26 PRECEDING AND 25 FOLLOWING)
       + sum(y) OVER (ORDER BY t ROWS BETWEEN 25 PRECEDING AND 26 FOLLOWING)) / 104.0 END AS ma
  FROM ser
), fit AS (
  SELECT regr_slope(ma, t) FILTER (WHERE t BETWEEN 26 AND least(77, n - 28)) AS fs,
         regr_intercept(ma, t) FILTER (WHERE t BETWEEN 26 AND least(77, n - 28)) AS fi,
         regr_slope(ma, t) FILTER (WHERE t BETWEEN greatest(26, n - 79) AND n - 28) AS bs,
         regr_intercept(ma, t) FILTER (WHERE t BETWEEN greatest(26, n - 79) AND n - 28) AS bi
  FROM ma
), tr AS (
  SELECT ma.*, CASE WHEN t < 26 THEN fi + fs * t WHEN t > n - 27 THEN bi + bs * t ELSE ma END AS trend
  FROM ma, fit
), ph AS (
  SELECT t % 52 AS phase, avg(y - trend) AS p FROM tr GROUP BY 1
), seas AS (
  SELECT phase, p - avg(p) OVER () AS seasonal FROM ph
), dec AS (
  SELECT tr.begin_of_week, tr.t, tr.n, tr.y, tr.trend, seas.seasonal, tr.y - tr.trend - seas.seasonal AS resid
  FROM tr JOIN seas ON tr.t % 52 = seas.phase
)"""

_EXTENDED = """, fut AS (
  SELECT CAST(m.last_week + CAST(7 * r.h AS INTEGER) AS DATE) AS begin_of_week, m.n - 1 + r.h AS t, seas.seasonal, TRUE AS is_future
  FROM (SELECT max(begin_of_week) AS last_week, max(n) AS n FROM dec) m
  CROSS JOIN range(1, 105) r(h)
  JOIN seas ON (m.n - 1 + r.h) % 52 = seas.phase
), ext AS (
  SELECT begin_of_week, t, seasonal, FALSE AS is_future FROM dec
  UNION ALL SELECT begin_of_week, t, seasonal, is_future FROM fut
), sm AS (
  SELECT *, CASE WHEN count(*) OVER win = 5 THEN avg(seasonal) OVER win END AS ma5
  FROM ext WINDOW win AS (ORDER BY t ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
)"""

_SALES_NORM = "CASE WHEN st <> 0 THEN s / st END"
_LOG_SALES = "CASE WHEN s > -1 THEN ln(1 + s) END"

_SMOOTH = "CASE WHEN month(begin_of_week) = 12 THEN seasonal ELSE coalesce(ma5, seasonal) END"

TOTAL_DECOMPOSITION_SQL = _TOTAL_TREND.format(value=_SALES_NORM) + """
SELECT begin_of_week, y, trend, seasonal, resid FROM dec"""

TOTAL_LAST_CYCLE_SQL = _TOTAL_TREND.format(value=_SALES_NORM) + """
SELECT begin_of_week, CAST(t - (n - 52) AS INTEGER) AS phase, seasonal FROM dec WHERE t >= n - 52"""

TOTAL_SEASONAL_EXTENSION_SQL = _TOTAL_TREND.format(value=_SALES_NORM) + _EXTENDED + """
SELECT begin_of_week, seasonal, is_future FROM ext"""

TOTAL_MOVING_AVERAGE_SQL = _TOTAL_TREND.format(value=_SALES_NORM) + _EXTENDED + """
SELECT begin_of_week, seasonal, ma5 FROM sm"""

TOTAL_SEASONALITY_SQL = _TOTAL_TREND.format(value=_SALES_NORM) + _EXTENDED + f"""
SELECT begin_of_week, {_SMOOTH} AS smooth_seasonality FROM sm"""

TOTAL_SEASONALITY_LOG_SALES_SQL = _TOTAL_TREND.format(value=_LOG_SALES) + _EXTENDED + f"""
SELECT begin_of_week, {_SMOOTH} AS smooth_seasonality FROM sm"""

HOLIDAY_SMOOTHING_JANUARY_SQL = _TOTAL_TREND.format(value=_SALES_NORM) + _EXTENDED + """
SELECT begin_of_week,
       CASE WHEN month(begin_of_week) = 12 OR (month(begin_of_week) = 1 AND day(begin_of_week) <= 21)
            THEN seasonal ELSE coalesce(ma5, seasonal) END AS smooth_seasonality
FROM sm"""

ORDERED_TOTAL_SERIES_SQL = _TOTAL_TREND.format(value=_SALES_NORM) + _EXTENDED + f"""
SELECT CAST(row_number() OVER (ORDER BY begin_of_week) AS INTEGER) AS position, begin_of_week,
       {_SMOOTH} AS smooth_seasonality, is_future
FROM sm"""
