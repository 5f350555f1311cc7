import sys

from registry_mart.cli import main

if __name__ == "__main__":
    sys.exit(main())
