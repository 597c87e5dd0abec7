"""Entry point for ``python -m seatrack`` and ``spark-submit``."""

import sys

from seatrack.cli import main

if __name__ == "__main__":
    sys.exit(main())
