"""CLI entry point for the corpus commands: ``python -m ledeline.llm``."""

from ledeline.llm.commands import main

if __name__ == "__main__":
    main()
