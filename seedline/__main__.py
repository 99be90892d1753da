"""Entry point for ``python -m seedline`` and ``spark-submit``."""

from seedline.cli import main

if __name__ == "__main__":
    main()
