"""Reference SQL (DuckDB dialect) for the series and decomposition jobs of the forecast family."""

from weekcast.plans.categories_oracle import _CAT

_COMPLETED = f"""completed AS (
  SELECT *, {_CAT} AS category_level FROM demand_weeks WHERE begin_of_week < DATE '2024-12-16'
)"""


def _decomposition(key: str) -> str:
    """CTEs ``ser .. dec`` decomposing series ``ser0(key, begin_of_week, y)`` with period 52."""
    return f""", ser AS (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY begin_of_week) - 1 AS t,
         count(*) OVER (PARTITION BY {key}) AS n FROM ser0
), ma AS (
  SELECT *, CASE WHEN t >= 26 AND t <= n - 27 THEN
      (sum(y) OVER (PARTITION BY {key} ORDER BY t ROWS BETWEEN 26 PRECEDING AND 25 FOLLOWING)
       + sum(y) OVER (PARTITION BY {key} ORDER BY t ROWS BETWEEN 25 PRECEDING AND 26 FOLLOWING)) / 104.0 END AS ma
  FROM ser
), fit AS (
  SELECT {key},
         regr_slope(ma, t) FILTER (WHERE t BETWEEN 26 AND least(77, n - 28)) AS fs,
         regr_intercept(ma, t) FILTER (WHERE t BETWEEN 26 AND least(77, n - 28)) AS fi,
         regr_slope(ma, t) FILTER (WHERE t BETWEEN greatest(26, n - 79) AND n - 28) AS bs,
         regr_intercept(ma, t) FILTER (WHERE t BETWEEN greatest(26, n - 79) AND n - 28) AS bi
  FROM ma GROUP BY {key}
), tr AS (
  SELECT ma.*, CASE WHEN t < 26 THEN fi + fs * t WHEN t > n - 27 THEN bi + bs * t ELSE ma END AS trend
  FROM ma JOIN fit USING ({key})
), ph AS (
  SELECT {key}, t % 52 AS phase, avg(y - trend) AS p FROM tr GROUP BY 1, 2
), seas AS (
  SELECT {key}, phase, p - avg(p) OVER (PARTITION BY {key}) AS seasonal FROM ph
), dec AS (
  SELECT tr.{key}, tr.begin_of_week, tr.t, tr.n, tr.y, tr.trend, seas.seasonal,
         tr.y - tr.trend - seas.seasonal AS resid
  FROM tr JOIN seas ON tr.{key} = seas.{key} AND tr.t % 52 = seas.phase
)"""


_NEXT_MONDAY = "(lo + CAST((8 - isodow(lo)) % 7 AS INTEGER))"

_CLUSTER_FILLED = f"""WITH {_COMPLETED}, ct AS (
  SELECT m.cluster, c.begin_of_week, coalesce(sum(c.qty_capped), 0) AS sales,
         coalesce(sum(c.num_instock_items), 0) AS stock
  FROM completed c JOIN cluster_map m USING (category_level)
  WHERE c.begin_of_week >= DATE '2016-01-01'
  GROUP BY m.cluster, c.begin_of_week
), b AS (
  SELECT cluster, min(begin_of_week) AS lo, max(begin_of_week) AS hi FROM ct GROUP BY cluster
), g AS (
  SELECT cluster, CAST(unnest(generate_series(CAST({_NEXT_MONDAY} AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                             INTERVAL 7 DAY)) AS DATE) AS begin_of_week
  FROM b
), filled AS (
  SELECT g.cluster, g.begin_of_week, coalesce(ct.sales, 0) AS sales, coalesce(ct.stock, 0) AS num_instock_items
  FROM g LEFT JOIN ct USING (cluster, begin_of_week)
), fy AS (
  SELECT *, CASE WHEN sales = 0 AND num_instock_items = 0 THEN 0.0
                 WHEN num_instock_items <> 0 AND sales / num_instock_items > -1
                 THEN ln(1 + sales / num_instock_items) END AS y
  FROM filled
), ok AS (
  SELECT cluster FROM fy GROUP BY cluster HAVING count(*) >= 104 AND count(*) FILTER (WHERE y IS NULL) = 0
)"""

CLUSTER_GAP_FILLED_WEEKS_SQL = _CLUSTER_FILLED + """
SELECT cluster, begin_of_week, sales, num_instock_items, y AS log_sales_norm FROM fy"""

CLUSTER_FUTURE_WEEKS_SQL = _CLUSTER_FILLED + """
SELECT cluster, CAST(r.h AS INTEGER) AS h, CAST(max(begin_of_week) + CAST(7 * r.h AS INTEGER) AS DATE) AS begin_of_week
FROM fy CROSS JOIN range(1, 105) r(h) GROUP BY cluster, r.h"""

CLUSTER_DECOMPOSITION_SQL = _CLUSTER_FILLED + """, ser0 AS (
  SELECT cluster, begin_of_week, y FROM fy WHERE cluster IN (SELECT cluster FROM ok)
)""" + _decomposition("cluster") + """
SELECT cluster, begin_of_week, y, trend, seasonal, resid FROM dec"""

CATEGORY_DECOMPOSITION_SQL = f"""WITH {_COMPLETED}, cw AS (
  SELECT category_level, begin_of_week, coalesce(sum(qty_capped), 0) AS s,
         coalesce(sum(num_instock_items), 0) AS st
  FROM completed GROUP BY 1, 2
), mon AS (
  SELECT * FROM cw WHERE isodow(begin_of_week) = 1
), ok AS (
  SELECT category_level FROM mon GROUP BY category_level
  HAVING date_diff('day', min(begin_of_week), max(begin_of_week)) // 7 + 1 >= 104
     AND date_diff('day', min(begin_of_week), max(begin_of_week)) // 7 + 1 = count(*)
     AND count(*) FILTER (WHERE st = 0 AND s <> 0) = 0
), ser0 AS (
  SELECT category_level, begin_of_week, CASE WHEN s = 0 AND st = 0 THEN 0.0 ELSE s / st END AS y
  FROM mon WHERE category_level IN (SELECT category_level FROM ok)
)""" + _decomposition("category_level") + """
SELECT category_level, begin_of_week, y, trend, seasonal, resid FROM dec"""

UNUSUAL_CATEGORY_WEEKS_SQL = f"""WITH d AS ({CATEGORY_DECOMPOSITION_SQL}), s AS (
  SELECT *, 1.4826 * median(abs(resid)) OVER (PARTITION BY category_level) AS spread FROM d
)
SELECT category_level, begin_of_week, y, trend + seasonal AS expected, resid / spread AS score
FROM s WHERE spread >= 1e-9 AND abs(resid) > 3 * spread"""

_ARTICLE_FILLED = """WITH aw AS (
  SELECT article_id, begin_of_week, coalesce(sum(qty_capped), 0) AS qty_capped,
         coalesce(sum(num_instock_items), 0) AS num_instock_items
  FROM demand_weeks WHERE begin_of_week < DATE '2024-12-16' AND isodow(begin_of_week) = 1
  GROUP BY 1, 2
), b AS (
  SELECT article_id, min(begin_of_week) AS lo, max(begin_of_week) AS hi FROM aw GROUP BY 1
), g AS (
  SELECT article_id, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 7 DAY))
                          AS DATE) AS begin_of_week
  FROM b
), filled AS (
  SELECT g.article_id, g.begin_of_week, coalesce(aw.qty_capped, 0) AS qty_capped,
         coalesce(aw.num_instock_items, 0) AS num_instock_items
  FROM g LEFT JOIN aw USING (article_id, begin_of_week)
)"""

ARTICLE_GAP_FILLED_WEEKS_SQL = _ARTICLE_FILLED + """
SELECT article_id, begin_of_week, qty_capped, num_instock_items FROM filled"""

ARTICLE_DECOMPOSITION_SQL = _ARTICLE_FILLED + """, ser0 AS (
  SELECT article_id, begin_of_week, qty_capped AS y FROM filled
  WHERE article_id IN (SELECT article_id FROM filled GROUP BY 1 HAVING count(*) >= 104)
)""" + _decomposition("article_id") + """
SELECT article_id, begin_of_week, trend, seasonal, resid FROM dec"""
