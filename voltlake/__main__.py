"""CLI entry point. Run with ``python -m voltlake`` or pass this file to ``spark-submit``."""

import sys

from voltlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
