"""Entry point for ``python -m quarterlight`` and ``spark-submit``."""

import sys

from quarterlight.cli import main

if __name__ == "__main__":
    sys.exit(main())
