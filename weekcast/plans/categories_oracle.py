"""Reference SQL (DuckDB dialect) for the category jobs; tables are views named as the tables."""

_KEY = "(coalesce(category_level_1, '') || '_' || coalesce(category_level_2, ''))"

# Relabel rules checked from the last to the first, so the last matching rule wins.
_CAT = f"""CASE
  WHEN contains(lower({_KEY}), 'sonnen') THEN 'Sonnenpflege'
  WHEN contains(lower({_KEY}), 'nischenpflege') OR contains(lower({_KEY}), 'detox')
       OR contains(lower({_KEY}), 'anti-aging') THEN 'Pflege_Gesichtspflege'
  WHEN contains(lower({_KEY}), 'wimpern') THEN 'Pflege_Augenpflege'
  WHEN contains(lower({_KEY}), 'accessoire') OR contains(lower({_KEY}), 'zubehör') THEN 'Accessoire'
  ELSE {_KEY} END"""

_RULE = f"""CASE
  WHEN contains(lower({_KEY}), 'sonnen') THEN 4
  WHEN contains(lower({_KEY}), 'nischenpflege') OR contains(lower({_KEY}), 'detox')
       OR contains(lower({_KEY}), 'anti-aging') THEN 3
  WHEN contains(lower({_KEY}), 'wimpern') THEN 2
  WHEN contains(lower({_KEY}), 'accessoire') OR contains(lower({_KEY}), 'zubehör') THEN 1
  ELSE 0 END"""

_COMPLETED = f"""completed AS (
  SELECT *, {_CAT} AS category_level FROM demand_weeks WHERE begin_of_week < DATE '2024-12-16'
)"""

_CW = f"""WITH {_COMPLETED}, cw AS (
  SELECT category_level, begin_of_week,
         coalesce(sum(qty), 0) AS qty, coalesce(sum(qty_capped), 0) AS qty_capped,
         coalesce(sum(num_sold_items), 0) AS num_sold_items,
         coalesce(sum(num_instock_items), 0) AS num_instock_items, count(*) AS rows
  FROM completed GROUP BY category_level, begin_of_week
)"""

NORMALIZED_CATEGORIES_SQL = f"""
SELECT category_level_1, category_level_2, {_KEY} AS raw_key, CAST({_RULE} AS INTEGER) AS rule,
       {_CAT} AS category_level, count(*) AS rows
FROM demand_weeks GROUP BY category_level_1, category_level_2"""

CATEGORY_KEYS_SQL = f"""
SELECT {_KEY} AS raw_key, count(DISTINCT (coalesce(category_level_1, chr(1)), coalesce(category_level_2, chr(1))))
       AS pairs, count(*) AS rows
FROM demand_weeks GROUP BY 1"""

CATEGORY_WEEK_TOTALS_SQL = _CW + """
SELECT category_level, begin_of_week, qty, qty_capped, num_sold_items, num_instock_items FROM cw"""

ADVENT_CATEGORIES_SQL = f"""WITH {_COMPLETED}
SELECT DISTINCT category_level FROM completed WHERE contains(category_level, 'Advent')"""

STATIC_CLUSTER_MAP_SQL = f"""WITH {_COMPLETED}
SELECT DISTINCT c.category_level, m.cluster FROM completed c JOIN cluster_map m USING (category_level)"""

UNMAPPED_CATEGORIES_SQL = f"""WITH {_COMPLETED}
SELECT category_level, count(*) AS rows, coalesce(sum(qty_capped), 0) AS qty_capped,
       min(begin_of_week) AS first_week, max(begin_of_week) AS last_week
FROM completed WHERE category_level NOT IN (SELECT category_level FROM cluster_map)
GROUP BY category_level"""

CATEGORY_BOUNDS_SQL = _CW + """
SELECT category_level, min(begin_of_week) AS first_week, max(begin_of_week) AS last_week,
       count(*) AS weeks, count(*) FILTER (WHERE isodow(begin_of_week) <> 1) AS non_monday_weeks,
       coalesce(date_diff('day', min(begin_of_week) FILTER (WHERE isodow(begin_of_week) = 1),
                          max(begin_of_week) FILTER (WHERE isodow(begin_of_week) = 1)) // 7 + 1
                - count(*) FILTER (WHERE isodow(begin_of_week) = 1), 0) AS missing_mondays
FROM cw GROUP BY category_level"""

OBSERVED_WEEKS_SQL = f"""WITH {_COMPLETED}
SELECT begin_of_week, count(DISTINCT category_level) AS categories, count(*) AS rows,
       isodow(begin_of_week) = 1 AS is_monday
FROM completed GROUP BY begin_of_week"""

CLUSTER_WEEK_TOTALS_SQL = f"""WITH {_COMPLETED}, ct AS (
  SELECT m.cluster, c.begin_of_week, coalesce(sum(c.qty_capped), 0) AS sales,
         coalesce(sum(c.num_instock_items), 0) AS num_instock_items
  FROM completed c JOIN cluster_map m USING (category_level)
  WHERE c.begin_of_week >= DATE '2016-01-01'
  GROUP BY m.cluster, c.begin_of_week
)
SELECT cluster, begin_of_week, sales, num_instock_items,
       CASE WHEN num_instock_items <> 0 THEN sales / num_instock_items END AS sales_norm,
       CASE WHEN num_instock_items <> 0 AND sales / num_instock_items > -1
            THEN ln(1 + sales / num_instock_items) END AS log_sales_norm
FROM ct"""

SERIES_VALIDATION_REPORT_SQL = _CW + """, r AS (
  SELECT category_level,
         count(*) FILTER (WHERE isodow(begin_of_week) = 1) AS mondays,
         coalesce(date_diff('day', min(begin_of_week) FILTER (WHERE isodow(begin_of_week) = 1),
                            max(begin_of_week) FILTER (WHERE isodow(begin_of_week) = 1)) // 7 + 1, 0) AS span_weeks,
         coalesce(sum(rows) FILTER (WHERE isodow(begin_of_week) <> 1), 0) AS non_monday_rows,
         count(*) FILTER (WHERE isodow(begin_of_week) = 1 AND num_instock_items = 0 AND qty_capped <> 0)
           AS zero_stock_weeks,
         count(*) FILTER (WHERE isodow(begin_of_week) = 1 AND num_instock_items = 0 AND qty_capped = 0)
           AS empty_weeks
  FROM cw GROUP BY category_level
)
SELECT category_level, mondays, span_weeks, span_weeks - mondays AS gaps, CAST(non_monday_rows AS BIGINT)
       AS non_monday_rows, zero_stock_weeks, empty_weeks,
       span_weeks >= 104 AND span_weeks = mondays AND zero_stock_weeks = 0 AS valid
FROM r"""

WEEKLY_DEMAND_MEASURES_SQL = """
WITH w AS (
  SELECT begin_of_week, coalesce(sum(qty_capped), 0) AS sales, coalesce(sum(num_instock_items), 0)
         AS num_instock_items
  FROM demand_weeks WHERE begin_of_week < DATE '2024-12-16' GROUP BY begin_of_week
), n AS (
  SELECT *, CASE WHEN num_instock_items <> 0 THEN sales / num_instock_items END AS sales_norm FROM w
)
SELECT begin_of_week, sales, num_instock_items, sales_norm,
       CASE WHEN sales > -1 THEN ln(1 + sales) END AS log_sales,
       CASE WHEN sales_norm > -1 THEN ln(1 + sales_norm) END AS log_sales_norm
FROM n"""

CATEGORY_LOG_RATES_SQL = _CW + """
SELECT category_level, begin_of_week,
       CASE WHEN num_instock_items <> 0 AND qty_capped / num_instock_items > -1
            THEN ln(1 + qty_capped / num_instock_items) ELSE 0.0 END AS log_rate
FROM cw WHERE begin_of_week >= DATE '2018-01-01'"""

RESTATED_CATEGORY_WEEK_TOTALS_SQL = f"""
WITH j AS (
  SELECT d.begin_of_week, d.qty, d.qty_capped, d.num_sold_items, d.num_instock_items,
         CASE WHEN a.article_id IS NOT NULL THEN a.category_level_1 ELSE d.category_level_1 END AS category_level_1,
         CASE WHEN a.article_id IS NOT NULL THEN a.category_level_2 ELSE d.category_level_2 END AS category_level_2,
         a.article_id IS NOT NULL AND (d.category_level_1 IS DISTINCT FROM a.category_level_1
                                       OR d.category_level_2 IS DISTINCT FROM a.category_level_2) AS moved
  FROM demand_weeks d LEFT JOIN articles a ON d.article_id = a.article_id
  WHERE d.begin_of_week < DATE '2024-12-16'
)
SELECT {_CAT} AS category_level, begin_of_week,
       coalesce(sum(qty), 0) AS qty, coalesce(sum(qty_capped), 0) AS qty_capped,
       coalesce(sum(num_sold_items), 0) AS num_sold_items, coalesce(sum(num_instock_items), 0) AS num_instock_items,
       count(*) FILTER (WHERE moved) AS moved_rows
FROM j GROUP BY 1, 2"""

COMPLETED_WEEKS_SQL = """
SELECT article_id, begin_of_week, category_level_1, category_level_2, qty, qty_capped, num_sold_items,
       num_instock_items, loaded_at
FROM demand_weeks WHERE begin_of_week < DATE '2024-12-16'"""

_ADVENT = _CW + """, weeks AS (
  SELECT DISTINCT begin_of_week FROM cw
), adv AS (
  SELECT DISTINCT category_level FROM cw WHERE contains(category_level, 'Advent')
), grid AS (
  SELECT a.category_level, w.begin_of_week,
         coalesce(cw.qty, 0) AS qty, coalesce(cw.qty_capped, 0) AS qty_capped,
         coalesce(cw.num_sold_items, 0) AS num_sold_items, coalesce(cw.num_instock_items, 0) AS num_instock_items
  FROM adv a CROSS JOIN weeks w LEFT JOIN cw USING (category_level, begin_of_week)
)"""

ADVENT_WEEK_GRID_SQL = _ADVENT + """
SELECT category_level, begin_of_week, qty, qty_capped, num_sold_items, num_instock_items FROM grid"""

DENSIFIED_CATEGORY_WEEKS_SQL = _ADVENT + """
SELECT category_level, begin_of_week, qty, qty_capped, num_sold_items, num_instock_items FROM grid
UNION ALL
SELECT category_level, begin_of_week, qty, qty_capped, num_sold_items, num_instock_items FROM cw
WHERE category_level NOT IN (SELECT category_level FROM adv)"""
