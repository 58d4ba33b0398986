"""Core analytics, implemented as DataFrame transformations.

Event processing:        sessions, marts, quality, profiling, tracking
Week over week:          weeks, kpis, rules, baselines, anomalies, customers, rfm, products, payload, headlines
Briefs:                  replies, validation, fallback, briefs, evaluation, reports
Serving saved results:   lookups, assistant
Audience:                reach, identity, attribution
Shared utilities:        joins, ranking, quantiles, sequences
"""
