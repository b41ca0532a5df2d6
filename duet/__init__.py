"""duet: Spark-native analytics for two-sided meeting data.

Each row of the input is a directed scorecard: one participant (``iid``) rates a
partner (``pid``) after a short date within an event (``wave``) and says yes or
no.  The package turns such cards into curated encounter tables, match funnels,
an interaction graph, persona clusters, staged rating trajectories and ternary
compositions.  Every operator is a plain function from DataFrame to DataFrame,
built from Spark SQL expressions so that Catalyst can prune, push down and
plan the work; jobs in :mod:`duet.plans` wire operators to tables on disk.
"""

__version__ = "0.1.0"
