"""``python -m cellarml ...`` runs the command line."""

import sys

from cellarml.cli import main

sys.exit(main())
