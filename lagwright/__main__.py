"""Entry point for ``python -m lagwright`` and ``spark-submit``."""

from lagwright.cli import main

if __name__ == "__main__":
    main()
