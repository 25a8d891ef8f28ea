"""``python -m dockline JOB DATA_DIR OUT_PATH`` runs one job; see ``dockline.cli``."""

import sys

from dockline.cli import main

sys.exit(main())
