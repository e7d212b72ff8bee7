"""CLI entry point for `python -m cardrecon` and `spark-submit`."""

import sys

from cardrecon.cli import main

sys.exit(main())
