"""Entry point for ``python -m claimtrail`` and for ``spark-submit``."""

from claimtrail.cli import main

if __name__ == "__main__":
    main()
