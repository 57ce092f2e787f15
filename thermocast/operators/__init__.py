"""DataFrame transformations used to build the jobs.

Two rules protect them from skew when one series dominates the data. Raw feeds are first
reduced by aggregations, which combine rows before the shuffle. Per-series windows and
lists are used only after that, when each series has at most one row per month.
"""
