"""Entry point for ``python -m stayrisk`` and ``spark-submit``."""

from stayrisk.cli import main

if __name__ == "__main__":
    main()
