"""Entry point for ``spark-submit``, which cannot run a package by name."""

import sys

from linework.cli import main

if __name__ == "__main__":
    sys.exit(main())
