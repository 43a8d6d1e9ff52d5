"""Entry point for `python -m cartcast` and `spark-submit`."""

from cartcast.cli import main

if __name__ == "__main__":
    main()
