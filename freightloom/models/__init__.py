"""Prediction, segmentation and forecasting models trained on the stored tables."""
