"""Estimation and forecasting models fitted to the data feeds."""
