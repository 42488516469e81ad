"""Entry point for `python -m stockturn` and `spark-submit`."""

from stockturn.cli import main

if __name__ == "__main__":
    main()
