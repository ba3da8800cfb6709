import sys

from quayside.cli import main

sys.exit(main())
