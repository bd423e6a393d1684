"""``python -m tillroll JOB DATA_DIR [OUTPUT]``: same as ``python -m tillroll.run``."""

import sys

from tillroll.run import main

sys.exit(main())
