"""Entry point for `python -m kitsplit` and `spark-submit`."""

from kitsplit.cli import main

if __name__ == "__main__":
    main()
