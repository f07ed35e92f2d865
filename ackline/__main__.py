"""Entry point for ``python -m ackline`` and ``spark-submit``."""

from ackline.cli import main

if __name__ == "__main__":
    main()
