"""Entry point for ``python -m linework``."""

import sys

from linework.cli import main

if __name__ == "__main__":
    sys.exit(main())
