"""CLI entry point for `python -m obslake` and `spark-submit obslake/__main__.py`."""

import sys

from obslake.cli import main

if __name__ == "__main__":
    sys.exit(main())
