import sys

from tillwater.cli import main

sys.exit(main())
