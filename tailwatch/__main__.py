"""Entry point for `python -m tailwatch` and for spark-submit."""

import sys

from tailwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
