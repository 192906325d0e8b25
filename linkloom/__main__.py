"""CLI entry point. Run ``python -m linkloom``, or pass this file to ``spark-submit``."""

import sys

from linkloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
