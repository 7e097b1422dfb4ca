"""CLI entry point for ``python -m reelgauge`` and ``spark-submit``."""

from reelgauge.cli import main

if __name__ == "__main__":
    main()
