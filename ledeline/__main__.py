"""CLI entry point for ``python -m ledeline`` and ``spark-submit``."""

from ledeline.cli.main import main

if __name__ == "__main__":
    main()
