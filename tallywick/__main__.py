"""Entry point for ``python -m tallywick`` and ``spark-submit``."""

from tallywick.cli import main

if __name__ == "__main__":
    main()
