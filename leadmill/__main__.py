"""Entry point for `python -m leadmill` and `spark-submit`."""

import sys

from leadmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
