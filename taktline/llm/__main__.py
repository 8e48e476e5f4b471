"""``python -m taktline.llm``: run a corpus query from the command line."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from taktline.cli import add_commands, run_command
from taktline.llm import queries
from taktline.registry import discover_queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query on the tables in a directory."""
    parser = argparse.ArgumentParser(
        prog="taktline.llm", description="Examine a text corpus."
    )
    add_commands(parser, discover_queries(queries))
    run_command(parser.parse_args(argv))


if __name__ == "__main__":
    main()
