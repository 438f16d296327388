import sys

from bunkhouse.cli import main

sys.exit(main())
