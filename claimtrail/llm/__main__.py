"""Entry point for ``python -m claimtrail.llm`` and for ``spark-submit``."""

from claimtrail.llm.cli import main

if __name__ == "__main__":
    main()
