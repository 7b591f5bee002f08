"""Entry point for ``python -m pumpwatch`` and ``spark-submit``."""

import sys

from pumpwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
