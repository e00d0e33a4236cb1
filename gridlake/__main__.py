"""Entry point for ``python -m gridlake`` and for ``spark-submit``."""

from gridlake.cli import main

if __name__ == "__main__":
    main()
