"""Entry point for `python -m skymart` and spark-submit."""

import sys

from skymart.cli import main

sys.exit(main())
