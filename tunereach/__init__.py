"""Music-reach analytics for short videos, on Spark DataFrames.

The package turns raw upload events, stored video-platform and music-recognition
answers and daily song-chart exports into clean events, a prepared chart, music
categories, boosted-tree forecasts of views, likes and comments under three
music scenarios, and reports over the scored videos. Every job is a DataFrame
plan (batch or Structured Streaming) that Catalyst optimises; the only Python
inside tasks is Unicode normalisation and the per-channel stream state.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "ml"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so that tasks run
# even where the package is not installed on the executors.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
