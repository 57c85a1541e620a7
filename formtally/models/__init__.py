"""Forecasting, estimation, segmentation and matching models trained on form and registry data."""
