"""Prediction and segmentation models trained on listening history and the catalog."""
