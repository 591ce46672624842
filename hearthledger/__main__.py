import sys

from hearthledger.cli import main

sys.exit(main())
