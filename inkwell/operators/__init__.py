"""Operators: ML pipeline stages, table operators and evaluation aggregates."""
