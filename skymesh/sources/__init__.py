"""Readers for the landed inputs: responses, extracts, postal points, boundaries."""
