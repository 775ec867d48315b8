"""The ``matchlens`` command-line interface."""

import logging
from collections.abc import Sequence

from matchlens.cli.commands import build_parser
from matchlens.session import build_session
from matchlens.sources.folders import cleanup_scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exit before starting Spark if the arguments are invalid."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("matchlens").setLevel(logging.INFO)
    with build_session(
        f"matchlens {args.command}", args.master, dict(args.conf)
    ) as spark:
        try:
            args.run(spark, args)
        finally:
            cleanup_scratch(spark)
