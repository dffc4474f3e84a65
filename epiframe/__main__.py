"""CLI entry point for ``python -m epiframe`` and ``spark-submit``."""

import sys

from epiframe.cli import main

if __name__ == "__main__":
    sys.exit(main())
