"""Models trained on stored tweets."""
