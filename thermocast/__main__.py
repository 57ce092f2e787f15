"""Entry point for running a job with ``python -m thermocast`` or by passing this file to ``spark-submit``."""

import sys

from thermocast.cli import main

if __name__ == "__main__":
    sys.exit(main())
