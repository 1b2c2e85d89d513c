"""Entry point for `python -m hoofprint` and for spark-submit."""

import sys

from hoofprint.cli import main

if __name__ == "__main__":
    sys.exit(main())
