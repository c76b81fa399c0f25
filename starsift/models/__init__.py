"""Models trained on historical reviews. Training saves a model to a new directory; scoring loads it."""
