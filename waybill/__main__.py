"""CLI entry point for ``python -m waybill`` and ``spark-submit``."""

import sys

from waybill.cli import main

if __name__ == "__main__":
    sys.exit(main())
