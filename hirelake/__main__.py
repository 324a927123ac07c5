"""Entry point for ``python -m hirelake`` and ``spark-submit``."""

from hirelake.cli import main

if __name__ == "__main__":
    main()
