"""Spark analytics for tagged match-video moments.

Analyst groups mark clips of football matches as good or bad and upload the
tagging tool's exports. This package loads those exports, validates and
deduplicates uploads, expands multi-value tag and player cells, and computes
the dashboard's indicators, timelines, histograms, share grids, rankings and
drill-downs as lazy Spark DataFrames.
"""

__version__ = "0.1.0"
