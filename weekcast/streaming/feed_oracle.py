"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs."""

from weekcast.plans.categories_oracle import _CAT
from weekcast.plans.quality_oracle import DEMAND_LATEST_VERSIONS_SQL
from weekcast.plans.total_oracle import TOTAL_SEASONALITY_SQL

STREAM_CATEGORY_WEEK_TOTALS_SQL = f"""
SELECT {_CAT} AS category_level, begin_of_week,
       coalesce(sum(qty), 0) AS qty, coalesce(sum(qty_capped), 0) AS qty_capped,
       coalesce(sum(num_sold_items), 0) AS num_sold_items, coalesce(sum(num_instock_items), 0) AS num_instock_items,
       count(*) AS rows
FROM demand_weeks WHERE begin_of_week IS NOT NULL GROUP BY 1, 2"""

STREAM_TOTAL_SEASONALITY_SQL = TOTAL_SEASONALITY_SQL

STREAM_DEMAND_QUARANTINE_SQL = """
SELECT article_id, begin_of_week, category_level_1, category_level_2, qty, qty_capped, num_sold_items,
       num_instock_items, loaded_at
FROM demand_weeks WHERE isodow(begin_of_week) = 1"""

STREAM_LATEST_VERSIONS_SQL = DEMAND_LATEST_VERSIONS_SQL
