"""The command line: run a ready-made job, or create, search, list and drop saved indexes."""

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from termloom.errors import TermloomError
from termloom.functions.snippets import Highlight, Summarize
from termloom.jobs.registry import DEFAULT_JOB, JOBS
from termloom.operators.codec import decode_maps
from termloom.operators.expansion import synonyms
from termloom.operators.ranking import DEFAULT_PAGE_SIZE
from termloom.operators.scoring import SCORERS
from termloom.plans.query_syntax import parse_query
from termloom.plans.search import SearchRequest, SortBy, search
from termloom.session import get_spark
from termloom.sources.catalog import Catalog
from termloom.sources.tables import Table
from termloom.spec import IndexSpec


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status. Options given without a subcommand are passed to ``run``."""
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv and argv[0].startswith("--") and argv[0] != "--help":
        argv.insert(0, "run")
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except TermloomError as error:
        print(f"termloom: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="termloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, *, catalog: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if catalog:
            subparser.add_argument(
                "--catalog", required=True, help="the folder of saved indexes"
            )
        return subparser

    add_command("jobs", _list_jobs, catalog=False)
    run_cmd = add_command("run", _run_job, catalog=False)
    run_cmd.add_argument(
        "job", nargs="?", default=DEFAULT_JOB, choices=JOBS, metavar="JOB"
    )
    run_cmd.add_argument("--data", required=True, help="the folder of input tables")
    run_cmd.add_argument(
        "--out",
        help="the folder for the job's tables and indexes, and for the table 'result'",
    )
    run_cmd.add_argument("--show", type=int, default=20, help="how many rows to print")

    create_cmd = add_command("create-index", _create_index)
    create_cmd.add_argument(
        "--source", required=True, help="documents with a doc_key column, or a keyspace"
    )
    create_cmd.add_argument(
        "--format", default="parquet", help="any format that Spark reads"
    )
    create_cmd.add_argument(
        "--definition",
        required=True,
        type=Path,
        help="a JSON file, as in IndexSpec.to_dict",
    )
    create_cmd.add_argument(
        "--rebuild", action="store_true", help="replace an index of the same name"
    )

    add_command("indexes", _list_indexes)
    add_command("drop-index", _drop_index).add_argument("--index", required=True)

    search_cmd = add_command("search", _search)
    search_cmd.add_argument("--index", required=True)
    search_cmd.add_argument("query")
    search_cmd.add_argument(
        "--filter",
        action="append",
        default=[],
        help="a further condition, such as '@year:[2000 2010]'",
    )
    search_cmd.add_argument("--in-keys", nargs="+", default=())
    search_cmd.add_argument("--in-fields", nargs="+", default=())
    search_cmd.add_argument(
        "--return",
        nargs="*",
        dest="return_fields",
        help="the fields to return; none for keys only",
    )
    search_cmd.add_argument("--slop", type=int)
    search_cmd.add_argument("--language")
    search_cmd.add_argument("--verbatim", action="store_true")
    search_cmd.add_argument("--keep-stop-words", action="store_true")
    search_cmd.add_argument(
        "--synonyms",
        help="a Parquet table of term and expansion, used in place of the stemmer",
    )
    search_cmd.add_argument("--scorer", choices=SCORERS, default="tfidf")
    search_cmd.add_argument(
        "--payload", type=bytes.fromhex, help="bytes for the scorer, in hexadecimal"
    )
    search_cmd.add_argument("--sort-by")
    search_cmd.add_argument("--descending", action="store_true")
    search_cmd.add_argument("--offset", type=int, default=0)
    search_cmd.add_argument("--limit", type=int, default=DEFAULT_PAGE_SIZE)
    search_cmd.add_argument("--highlight", nargs="*", metavar="FIELD")
    search_cmd.add_argument("--summarize", nargs="*", metavar="FIELD")
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a ready-made job on a folder of tables."""
    spark, job = get_spark(), JOBS[options.job]
    accepts_out_dir = "out_dir" in inspect.signature(job).parameters
    result = job(
        spark, options.data, **({"out_dir": options.out} if accepts_out_dir else {})
    )
    if options.out:
        result = Table(spark, f"{options.out}/result").overwrite(result)
    _print_rows(result, options.show)


def _create_index(options: argparse.Namespace) -> None:
    """Build and save an index."""
    spec = IndexSpec.from_dict(
        json.loads(options.definition.read_text(encoding="utf-8"))
    )
    spark = get_spark()
    source = (
        spark.read.format(options.format).option("header", True).load(options.source)
    )
    documents = (
        decode_maps(source)
        if set(source.columns) == {"doc_key", "field_name", "field_value"}
        else source
    )
    index = Catalog(spark, options.catalog).create(
        spec, documents, rebuild=options.rebuild
    )
    print(f"{spec.name}: {index.n_docs} documents")


def _list_indexes(options: argparse.Namespace) -> None:
    """List the saved indexes with their sizes."""
    catalog = Catalog(get_spark(), options.catalog)
    for index in map(catalog.open, catalog.names()):
        print(
            f"{index.spec.name}: {index.n_docs} documents, {index.n_tokens} tokens, {index.n_segments} segments"
        )


def _drop_index(options: argparse.Namespace) -> None:
    """Drop a saved index without deleting its documents."""
    Catalog(get_spark(), options.catalog).drop(options.index)


def _search(options: argparse.Namespace) -> None:
    """Run a search request against a saved index."""
    spark = get_spark()
    request = SearchRequest(
        options.query,
        filters=[parse_query(condition) for condition in options.filter],
        in_keys=options.in_keys,
        in_fields=options.in_fields,
        return_fields=options.return_fields,
        slop=options.slop,
        language=options.language,
        verbatim=options.verbatim,
        keep_stop_words=options.keep_stop_words,
        expander=(
            synonyms(spark.read.parquet(options.synonyms)) if options.synonyms else None
        ),
        scorer=SCORERS[options.scorer],
        payload=options.payload,
        sort_by=(
            SortBy(options.sort_by, options.descending) if options.sort_by else None
        ),
        offset=options.offset,
        limit=options.limit,
        highlight=(
            None if options.highlight is None else Highlight(tuple(options.highlight))
        ),
        summarize=(
            None if options.summarize is None else Summarize(tuple(options.summarize))
        ),
    )
    _print_rows(
        search(Catalog(spark, options.catalog).open(options.index), request),
        options.limit,
    )


def _print_rows(df: DataFrame, limit: int) -> None:
    for row in df.selectExpr("to_json(struct(*)) AS line").take(limit):
        print(row.line)
