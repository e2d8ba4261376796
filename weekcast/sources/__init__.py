"""Sources: the weekly sales feed, the article master, the cluster map and a line-item stand-in."""

from weekcast.sources.demand import (
    DEMAND_SCHEMA,
    completed_weeks,
    quarantine_reason,
    read_articles,
    read_cluster_map,
    read_demand,
    read_demand_jdbc,
    split_quarantine,
    table_path,
)

__all__ = [
    "DEMAND_SCHEMA",
    "completed_weeks",
    "quarantine_reason",
    "read_articles",
    "read_cluster_map",
    "read_demand",
    "read_demand_jdbc",
    "split_quarantine",
    "table_path",
]
