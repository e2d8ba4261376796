"""DataFrame operators over long weekly tables.

Time-series operators take ``keys``, the columns that identify a series (an
empty list for one series), and work on every series of the table in one plan.
"""
