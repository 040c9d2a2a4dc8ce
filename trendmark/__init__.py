"""trendmark: body-weight goal tracking for any number of subjects on Spark.

The library ingests three feeds of dated measurements (daily summaries,
measure groups and manual form entries), keeps a store of reading documents
with per-feed sync cursors, reduces the store to one row per subject and day,
and derives baselines, goal lines, linear and LOWESS trends, progress figures
and reports from it.  Every operator is a function from DataFrames to a
DataFrame built from Spark's own expressions, keyed by ``subject_id`` so that
one plan serves every subject at once.
"""

from trendmark.challenge import Challenge

__all__ = ["Challenge"]
