"""Entry point for ``python -m flatlake`` and ``spark-submit``."""

from flatlake.cli import main

if __name__ == "__main__":
    main()
