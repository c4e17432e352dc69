"""Entry point for ``python -m pressbox`` and ``spark-submit``."""

import sys

from pressbox.cli import main

if __name__ == "__main__":
    sys.exit(main())
