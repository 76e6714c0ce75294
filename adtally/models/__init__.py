"""Prediction and scoring models.

Predictive jobs train only on events before their ``cutoff`` and are evaluated on the period after.
"""
