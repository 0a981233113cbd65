"""Command-line entry point."""

from tabsync.cli import main

if __name__ == "__main__":
    main()
