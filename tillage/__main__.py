"""CLI entry point for `python -m tillage` and `spark-submit`."""

import sys

from tillage.cli import main

if __name__ == "__main__":
    sys.exit(main())
