"""Entry point for ``python -m navmill`` and ``spark-submit navmill/__main__.py``."""

import sys

from navmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
