"""Entry point for ``python -m redress`` and ``spark-submit``."""

from redress.cli import main

if __name__ == "__main__":
    main()
