"""NumPy helpers that tasks call on one Arrow batch of pictures at a time."""
