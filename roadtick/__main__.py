"""Entry point for ``python -m roadtick`` and ``spark-submit``."""

import sys

from roadtick.cli import main

if __name__ == "__main__":
    sys.exit(main())
