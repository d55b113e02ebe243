"""Cancellation classifiers, their training pipeline and model persistence."""
