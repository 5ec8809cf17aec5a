"""Prediction and segmentation models trained on the daily history and the log."""
