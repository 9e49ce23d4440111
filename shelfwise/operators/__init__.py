"""Reusable DataFrame operators.

interactions   catalogue and reader joins, projection, label filter, semi-join filter, catalogue dedupe
dictionary     frequency-ordered dense codes, encode, decode, extend
split          seeded pair-hash split and row-level random split
factorization  non-negative ALS (MLlib or normal equations) and fixed-side solves (fold-in)
scoring        pair predictions and exact blocked top-k
metrics        RMSE, rounded accuracy and counts in one aggregation
validation     rating, event and catalogue validation
reports        data-quality and usage reports
sketches       approximate distinct counts and quantiles
"""
