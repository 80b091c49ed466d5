"""CLI entry point for ``python -m starlayer`` and ``spark-submit``."""

import sys

from starlayer.cli import main

sys.exit(main())
