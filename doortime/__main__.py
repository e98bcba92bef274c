"""CLI entry point for ``python -m doortime`` and ``spark-submit``."""

import sys

from doortime.cli import main

if __name__ == "__main__":
    sys.exit(main())
