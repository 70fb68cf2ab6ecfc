"""Run a job with ``python -m feedsift <command>``, or pass this file to ``spark-submit``."""

import sys

from feedsift.cli import main

sys.exit(main())
