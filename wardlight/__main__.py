"""Entry point for `python -m wardlight` and for `spark-submit`."""

import sys

from wardlight.cli import main

sys.exit(main())
