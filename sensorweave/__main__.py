"""CLI entry point for ``python -m sensorweave`` and ``spark-submit``."""

from sensorweave.cli import main

if __name__ == "__main__":
    main()
