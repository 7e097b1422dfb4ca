"""Market study pipeline: conform and unify the sources, aggregate by title and build reports."""
