"""Metric analytics: totals, ratios, trends, rankings and sketches."""
