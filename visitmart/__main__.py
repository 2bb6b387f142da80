"""CLI entry point. Run ``python -m visitmart`` or pass this file to spark-submit."""

import sys

from visitmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
