"""Entry point for ``python -m playtally``."""

import sys

from playtally.cli import main

sys.exit(main())
