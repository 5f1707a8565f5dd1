"""Entry point for ``python -m cardsift`` and ``spark-submit``."""

from cardsift.cli import main

if __name__ == "__main__":
    main()
