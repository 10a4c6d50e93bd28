"""Reusable DataFrame operators: projections, filters, measures, rankings and rule recoding."""
