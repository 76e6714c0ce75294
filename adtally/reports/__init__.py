"""Performance views, standard reports and the summary tables built on them.

Events are pre-aggregated into counters per ad, user or day before the shuffle. Partial aggregation
starts map-side, so even a hot ad or user key reaches a join as a single row.
"""
