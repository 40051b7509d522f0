"""Entry point for ``python -m wagemill``."""

import sys

from wagemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
