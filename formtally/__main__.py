"""Entry point for ``python -m formtally`` and for spark-submit."""

import sys

from formtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
