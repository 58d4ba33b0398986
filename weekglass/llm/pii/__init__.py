"""Detect and redact PII by scoring candidate spans with gradient boosting, entirely in SQL expressions.

`candidates` generates overlapping spans with high-recall patterns, `features` extracts format and context features,
`model` scores the spans with boosted trees and calibrated thresholds, and `redaction` applies the predictions.
`examples` generates synthetic labelled training data for users who have none.
"""
