"""CLI entry point. Run with ``python -m tillhouse`` or pass this file to ``spark-submit``."""

import sys

from tillhouse.cli import main

sys.exit(main())
