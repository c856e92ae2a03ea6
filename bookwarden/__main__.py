"""Command-line entry point."""

from bookwarden.cli import main

if __name__ == "__main__":
    main()
