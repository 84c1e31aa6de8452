"""Entry point for `python -m rowfence` and `spark-submit`."""

from rowfence.cli import main

if __name__ == "__main__":
    main()
