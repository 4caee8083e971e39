"""Entry point for `python -m cartscore` and for `spark-submit`."""

import sys

from cartscore.cli import main

if __name__ == "__main__":
    sys.exit(main())
