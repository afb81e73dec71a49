"""CLI entry point for `python -m adlantern` and `spark-submit`."""

from adlantern.cli import main

if __name__ == "__main__":
    main()
