import sys

from pluvio.cli import main

sys.exit(main())
