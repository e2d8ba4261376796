"""Sinks: typed, fully materialised table replacement."""

from weekcast.sinks.tables import conform_sink_types, overwrite_table, save_table, saved_table, table_location

__all__ = ["conform_sink_types", "overwrite_table", "save_table", "saved_table", "table_location"]
