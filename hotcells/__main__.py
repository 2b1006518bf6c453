"""Entry point for ``python -m hotcells`` and for ``spark-submit``."""

import sys

from hotcells.cli import main

sys.exit(main())
