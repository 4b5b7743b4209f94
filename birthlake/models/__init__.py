"""Forecasting and risk models with distributed training."""
