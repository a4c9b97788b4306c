import sys

from rooftree.cli import main

sys.exit(main())
