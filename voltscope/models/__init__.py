"""Regression on any DataFrame: splitting, fitting, tuning and evaluation.

Features are column names or a mapping from feature name to SQL expression. Models store these
expressions and score raw rows directly, which prevents training/serving skew. Fitting skips rows
with non-finite features or labels. A model predicts null for rows with non-finite features, and
for every row if it could not be fitted.
"""
