"""Run a query over a corpus folder, and show its first rows or save them all."""

import argparse
from collections.abc import Sequence

from quartercast.llm import queries
from quartercast.session import build_session

# Maps each query to its query-specific options and their help text.
_COMMANDS = {
    queries.url_verdicts: {},
    queries.archived_pages: {
        "--output-dir": "a new folder for the archive, which is then kept"
    },
    queries.identified_languages: {},
    queries.exact_copies: {},
    queries.near_copies: {},
    queries.deduplicated_lines: {},
    queries.source_mix: {},
    queries.token_digests: {
        "--vocabulary": "a tokenizer file, instead of that in TOKENIZER_DIR"
    },
    queries.nearest_embeddings: {},
    queries.document_shards: {},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    options = vars(_build_parser().parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("save")
    result_df = query(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m quartercast.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query, query_options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data-dir", required=True, help="folder of <table>.parquet inputs"
        )
        subparser.add_argument("--save", help="a new folder for the result, as Parquet")
        for option, help_text in query_options.items():
            subparser.add_argument(option, help=help_text)
    return parser
