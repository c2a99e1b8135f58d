"""Forecasting, prediction and clustering models. All are fitted on the cluster and are deterministic."""
