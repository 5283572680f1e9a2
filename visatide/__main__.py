"""Entry point for ``python -m visatide`` and for ``spark-submit``."""

from visatide.cli import main

if __name__ == "__main__":
    main()
