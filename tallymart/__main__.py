"""Entry point for `python -m tallymart` and spark-submit."""

from tallymart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
