"""CLI entry point for ``python -m leadcast`` and ``spark-submit``."""

import sys

from leadcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
