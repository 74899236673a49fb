"""``python -m lexitally`` runs the command line (see ``lexitally.cli``)."""

import sys

from lexitally.cli import main

sys.exit(main())
