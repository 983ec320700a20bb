"""Forecasting, classification and other models trained on the request logs."""
