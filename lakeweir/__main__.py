"""Entry point for ``python -m lakeweir``."""

import sys

from lakeweir.cli import main

if __name__ == "__main__":
    sys.exit(main())
