"""Entry point for ``python -m voltscope`` and for ``spark-submit``."""

from voltscope.cli import main

if __name__ == "__main__":
    main()
