"""Entry point for ``python -m foldwright`` and spark-submit."""

from foldwright.cli import main

if __name__ == "__main__":
    main()
