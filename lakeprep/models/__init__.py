"""Predictive models fitted to the data.

Each model aggregates its training rows to counts or sums on the executors, so fitting takes a
single pass over the data. Predictions use column expressions or joins.
"""
