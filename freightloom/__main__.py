"""Entry point for ``python -m freightloom`` and ``spark-submit``."""

import sys

from freightloom.cli import main

sys.exit(main())
