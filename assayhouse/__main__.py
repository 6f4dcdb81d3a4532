import sys

from assayhouse.cli import main

sys.exit(main())
