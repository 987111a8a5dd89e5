"""Fitting and forecasting for the purchase and spend models."""
