"""Write the report of one corpus operator as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from registry_mart.llm import queries
from registry_mart.llm.token_counts import count_tokens, list_token_files
from registry_mart.named_queries import get_module_queries
from registry_mart.session import build_session


def build_argument_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m registry_mart.llm", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="new folder for the report"
    )

    for name, query in get_module_queries(queries).items():
        query_parser = subparsers.add_parser(
            name, parents=[output_parser], help=inspect.getdoc(query)
        )
        query_parser.add_argument(
            "--tables", required=True, help="folder of tables named <table>.parquet"
        )
        query_parser.set_defaults(
            run=lambda spark, args, query=query: query(spark, args.tables)
        )

    token_parser = subparsers.add_parser(
        "token_counts",
        parents=[output_parser],
        help="The documents in flat token files.",
    )
    token_parser.add_argument("--files", required=True, help="folder of .bin files")
    token_parser.add_argument(
        "--separator", required=True, type=int, help="id that ends a document"
    )
    token_parser.add_argument("--dtype", default="<u2", help="NumPy type of a token")
    token_parser.set_defaults(
        run=lambda spark, args: count_tokens(
            list_token_files(spark, args.files), args.separator, args.dtype
        )
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_argument_parser().parse_args(argv)
    args.run(build_session(args.master), args).write.parquet(args.output)


if __name__ == "__main__":
    main()
