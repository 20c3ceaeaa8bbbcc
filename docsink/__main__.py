"""CLI entry point. Run ``python -m docsink``, or pass this file to ``spark-submit``."""

import sys

from docsink.cli import main

if __name__ == "__main__":
    sys.exit(main())
