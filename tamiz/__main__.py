"""CLI entry point for `python -m tamiz` and `spark-submit`."""

import sys

from tamiz.cli import main

sys.exit(main())
