import sys

from nearmark.cli import main

sys.exit(main())
