"""entityscope: Spark-native reporting over stores of JSON entity documents.

Sanction records name the people, companies, vessels and other entities they
target.  The library joins records to their targets, works out which are in
force at a clock reading, cleans names and labels, and builds timelines,
cross-tabs, period summaries, data-quality profiles and change-feed views as
Spark DataFrames.  Every job is a declarative DataFrame plan so that Catalyst
and adaptive execution choose the physical strategy.
"""

from entityscope.params import ReportParams

__all__ = ["ReportParams"]
