"""Entry point for ``python -m tickweave``. This file can also be passed to ``spark-submit``."""

import sys

from tickweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
