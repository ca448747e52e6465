"""Whole jobs built from the operators: one per query, plus the month-end runs."""
