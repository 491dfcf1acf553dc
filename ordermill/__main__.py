"""CLI entry point. Run `python -m ordermill`, or pass this file to spark-submit."""

import sys

from ordermill.cli import main

sys.exit(main())
