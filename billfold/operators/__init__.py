"""Operators: DataFrame functions from billing tables to reports and next tables."""
