"""``python -m audience_engine``: see ``audience_engine.cli``."""

import sys

from audience_engine.cli import main

sys.exit(main())
