"""Fare modelling: deterministic split, fitted encoders, regressors, metrics and the model store."""
