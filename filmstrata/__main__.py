"""Entry point for ``python -m filmstrata`` and for ``spark-submit``."""

from filmstrata.cli import main

if __name__ == "__main__":
    main()
