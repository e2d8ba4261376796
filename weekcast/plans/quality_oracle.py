"""Reference SQL (DuckDB dialect) for the feed checks."""

_ALL = ("article_id, begin_of_week, category_level_1, category_level_2, qty, qty_capped, num_sold_items, "
        "num_instock_items, loaded_at")

DEMAND_ROW_CHECKS_SQL = f"""
WITH r AS (
  SELECT 'null_week' AS rule, count(*) FILTER (WHERE begin_of_week IS NULL) AS bad_rows FROM demand_weeks
  UNION ALL SELECT 'not_monday', count(*) FILTER (WHERE isodow(begin_of_week) <> 1) FROM demand_weeks
  UNION ALL SELECT 'open_week', count(*) FILTER (WHERE begin_of_week >= DATE '2024-12-16') FROM demand_weeks
  UNION ALL SELECT 'null_qty', count(*) FILTER (WHERE qty IS NULL) FROM demand_weeks
  UNION ALL SELECT 'null_qty_capped', count(*) FILTER (WHERE qty_capped IS NULL) FROM demand_weeks
  UNION ALL SELECT 'null_stock', count(*) FILTER (WHERE num_instock_items IS NULL) FROM demand_weeks
  UNION ALL SELECT 'negative_qty', count(*) FILTER (WHERE qty < 0) FROM demand_weeks
  UNION ALL SELECT 'capped_above_qty', count(*) FILTER (WHERE qty_capped > qty) FROM demand_weeks
  UNION ALL SELECT 'sales_without_stock', count(*) FILTER (WHERE qty > 0 AND num_instock_items = 0) FROM demand_weeks
  UNION ALL SELECT 'no_category', count(*) FILTER (WHERE category_level_1 IS NULL AND category_level_2 IS NULL)
            FROM demand_weeks
  UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(c - 1), 0) AS BIGINT)
            FROM (SELECT count(*) AS c FROM demand_weeks GROUP BY {_ALL})
  UNION ALL SELECT 'unknown_article', count(*) FILTER (WHERE article_id NOT IN (SELECT article_id FROM articles))
            FROM demand_weeks
)
SELECT rule, CAST(bad_rows AS BIGINT) AS bad_rows, (SELECT count(*) FROM demand_weeks) AS all_rows FROM r"""

QUARANTINED_DEMAND_ROWS_SQL = f"""
SELECT {_ALL}, CASE WHEN begin_of_week IS NULL THEN 'null_week' ELSE 'not_monday' END AS reason
FROM demand_weeks WHERE begin_of_week IS NULL OR isodow(begin_of_week) <> 1"""

DUPLICATE_DEMAND_ROWS_SQL = f"""
SELECT {_ALL}, count(*) AS copies FROM demand_weeks GROUP BY {_ALL} HAVING count(*) >= 2"""

LATE_DEMAND_ROWS_SQL = """
SELECT begin_of_week, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at >= CAST(begin_of_week + 14 AS TIMESTAMP)) AS late_rows,
       CAST(max(date_diff('day', begin_of_week, CAST(loaded_at AS DATE))) AS INTEGER) AS max_delay_days
FROM demand_weeks WHERE begin_of_week IS NOT NULL GROUP BY begin_of_week"""

ORPHAN_DEMAND_ROWS_SQL = """
SELECT article_id, count(*) AS rows, min(begin_of_week) AS first_week, max(begin_of_week) AS last_week,
       coalesce(sum(qty), 0) AS qty
FROM demand_weeks WHERE article_id NOT IN (SELECT article_id FROM articles) GROUP BY article_id"""

CATEGORY_DRIFT_SQL = """
WITH j AS (
  SELECT d.article_id, d.begin_of_week,
         d.category_level_1 IS DISTINCT FROM a.category_level_1
         OR d.category_level_2 IS DISTINCT FROM a.category_level_2 AS drifts
  FROM demand_weeks d JOIN articles a USING (article_id)
)
SELECT article_id, count(*) AS rows, count(*) FILTER (WHERE drifts) AS drift_rows,
       max(begin_of_week) FILTER (WHERE drifts) AS last_drift_week
FROM j GROUP BY article_id HAVING count(*) FILTER (WHERE drifts) > 0"""

LATE_ROW_RESTATEMENT_SQL = """
WITH r AS (
  SELECT *, loaded_at < CAST(begin_of_week + 9 AS TIMESTAMP) AS first
  FROM demand_weeks WHERE begin_of_week < DATE '2024-12-16' AND isodow(begin_of_week) = 1
), a AS (
  SELECT begin_of_week,
         coalesce(sum(qty_capped) FILTER (WHERE first), 0) AS first_sales,
         coalesce(sum(num_instock_items) FILTER (WHERE first), 0) AS first_stock,
         coalesce(sum(qty_capped), 0) AS final_sales, coalesce(sum(num_instock_items), 0) AS final_stock,
         count(*) FILTER (WHERE NOT first) AS late_rows
  FROM r GROUP BY begin_of_week
)
SELECT begin_of_week, first_sales, CAST(first_stock AS BIGINT) AS first_stock, final_sales,
       CAST(final_stock AS BIGINT) AS final_stock,
       CASE WHEN first_stock <> 0 THEN first_sales / first_stock END AS first_norm,
       CASE WHEN final_stock <> 0 THEN final_sales / final_stock END AS final_norm, late_rows
FROM a"""

DEMAND_LATEST_VERSIONS_SQL = f"""
SELECT {_ALL} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY article_id, begin_of_week
    ORDER BY loaded_at DESC NULLS LAST, qty DESC NULLS LAST, qty_capped DESC NULLS LAST,
             num_instock_items DESC NULLS LAST, num_sold_items DESC NULLS LAST,
             category_level_1 DESC NULLS LAST, category_level_2 DESC NULLS LAST) AS rn
  FROM demand_weeks WHERE begin_of_week IS NOT NULL
) WHERE rn = 1"""

MERGE_WEEKLY_INCREMENT_SQL = """
SELECT category_level_1, category_level_2, begin_of_week,
       coalesce(sum(qty), 0) AS qty, coalesce(sum(qty_capped), 0) AS qty_capped,
       coalesce(sum(num_sold_items), 0) AS num_sold_items, coalesce(sum(num_instock_items), 0) AS num_instock_items,
       count(*) AS rows
FROM demand_weeks WHERE begin_of_week IS NOT NULL GROUP BY 1, 2, 3"""
