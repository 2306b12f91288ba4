import sys

from armgauge.cli import main

sys.exit(main())
