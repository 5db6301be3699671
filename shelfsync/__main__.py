"""Entry point for ``python -m shelfsync`` and for ``spark-submit``."""

import sys

from shelfsync.cli import main

sys.exit(main())
