"""Entry point for ``python -m hotcells.llm``."""

import sys

from hotcells.llm.cli import main

sys.exit(main())
