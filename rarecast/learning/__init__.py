"""Classifier training, validation and hyperparameter search."""
