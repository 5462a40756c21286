"""Entry point of ``python -m clickyield`` and of ``spark-submit``."""

from clickyield.cli import main

if __name__ == "__main__":
    main()
