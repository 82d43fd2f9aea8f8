"""CLI entry point for the corpus jobs: ``python -m tallyworks.llm``."""

from tallyworks import cli
from tallyworks.llm import jobs

COMMANDS = cli.get_public_functions(jobs)

if __name__ == "__main__":
    cli.main(commands=COMMANDS)
