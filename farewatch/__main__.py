"""CLI entry point for `python -m farewatch` and `spark-submit farewatch/__main__.py`."""

import sys

from farewatch.cli import main

sys.exit(main())
