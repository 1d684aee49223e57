"""Run the command-line jobs: ``python -m farebox <job> ...``."""

from farebox.cli import main

if __name__ == "__main__":
    main()
