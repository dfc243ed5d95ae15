"""Entry point for ``python -m refrange`` and for ``spark-submit``."""

from refrange.cli import main

if __name__ == "__main__":
    main()
