"""CLI entry point: ``python -m riskflow`` or ``spark-submit riskflow/__main__.py``."""

import sys

from riskflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
