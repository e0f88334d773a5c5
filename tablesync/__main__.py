"""Entry point for ``python -m tablesync``."""

import sys

from tablesync.cli import main

sys.exit(main())
