"""Reference SQL (DuckDB dialect) for the sink-typed total curve."""

from weekcast.plans.total_oracle import TOTAL_SEASONALITY_SQL

SINK_TYPED_TOTAL_SQL = f"""
SELECT begin_of_week, CAST(smooth_seasonality AS DECIMAL(36, 15)) AS smooth_seasonality
FROM ({TOTAL_SEASONALITY_SQL})"""
