"""Entry point for ``python -m maltlake``; this file can also be passed to spark-submit."""

import sys

from maltlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
