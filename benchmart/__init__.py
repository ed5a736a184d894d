"""benchmart: a Spark warehouse for database-benchmark results.

Contributed result files (CSV) are staged, modelled as a star schema, ranked by
the rows each engine's plans process, and turned into leaderboards, workload
scorecards, estimation-error histograms and plan-text profiles.  Every job is a
function from DataFrames to a DataFrame, so it runs unchanged on a laptop or a
cluster.
"""

__version__ = "0.1.0"
