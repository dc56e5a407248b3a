"""Entry point for ``python -m rarecast`` and for ``spark-submit``."""

from rarecast.cli import main

if __name__ == "__main__":
    main()
