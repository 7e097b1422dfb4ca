"""Models trained on ratings and reviews."""
