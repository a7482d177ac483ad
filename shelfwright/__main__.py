"""Entry point for ``python -m shelfwright`` and ``spark-submit``."""

import sys

from shelfwright.cli import main

sys.exit(main())
