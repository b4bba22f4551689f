"""Models trained on headlines."""
