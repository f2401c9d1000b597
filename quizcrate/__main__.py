import sys

from quizcrate.cli import main

sys.exit(main())
