"""Run a job from the command line: ``python -m crewledger --help``."""

from crewledger.cli import main

if __name__ == "__main__":
    main()
