"""CLI entry point: run ``python -m filingdesk`` or pass this file to ``spark-submit``."""

import sys

from filingdesk.cli import main

if __name__ == "__main__":
    sys.exit(main())
