import sys

from chartlake.cli import main

sys.exit(main())
