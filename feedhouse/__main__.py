"""Entry point for ``python -m feedhouse``."""

import sys

from feedhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
