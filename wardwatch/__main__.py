"""Run a job with `python -m wardwatch`, or by passing this file to `spark-submit`."""

import sys

from wardwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
