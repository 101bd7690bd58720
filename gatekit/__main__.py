"""Entry point for ``python -m gatekit`` and ``spark-submit``."""

import sys

from gatekit.cli import main

if __name__ == "__main__":
    sys.exit(main())
