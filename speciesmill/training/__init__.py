"""Classifier head training on frozen backbone features, with experiment tracking."""
