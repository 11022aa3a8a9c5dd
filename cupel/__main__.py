"""Entry point for running the CLI with ``python -m cupel`` or ``spark-submit``."""

from cupel.cli import main

if __name__ == "__main__":
    main()
