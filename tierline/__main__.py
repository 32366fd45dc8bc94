"""Entry point for ``python -m tierline`` and for ``spark-submit``."""

from tierline.cli import main

if __name__ == "__main__":
    main()
