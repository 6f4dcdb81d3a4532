"""Entry point for ``python -m assayhouse.llm``, the corpus CLI."""

from assayhouse.llm.cli import main

main()
