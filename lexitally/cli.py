"""Command line: run one word-count job from text files or a lines table to an output folder.

Usage (with ``spark-submit`` or plain ``python -m``)::

    python -m lexitally.cli JOB --output DIR [--case-sensitive]
                            [--stop-words FILE] PATH [PATH ...]
    python -m lexitally.cli JOB --output DIR --tables DIR [--corpus NAME ...]
                            [--case-sensitive] [--stop-list NAME]

JOB is one of ``wordcount_boundary``, ``wordcount_fold_line``,
``wordcount_stop_words``, ``wordcount_cased``, ``wordcount_fold_token`` and
``most_used_word``.  Each PATH is a file, folder or glob; ``.gz`` and
``.bz2`` files are decompressed, and a path given twice is read twice.  With
``--tables`` the lines come from the ``text_lines`` table of that folder
instead, all of them or those of the named corpora (a corpus named twice is
read twice), and ``--stop-list`` names a list of the ``stop_lists`` table.  The
result is written to DIR, which must not exist (``most_used_word`` prints its
result if DIR is missing), as LF-terminated lines in
word order: ``word<TAB>count`` for the first three jobs, a JSON-quoted word,
a tab and the count for the others.  The exit status is 0 on success and 1
on any failure.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame

from lexitally.operators.ranking import most_frequent
from lexitally.plans.requests import FORMAT_OF_JOB
from lexitally.plans.wordcount import CASED, FOLD_TOKEN, count_alpha, count_boundary, count_fold_line
from lexitally.session import build_session
from lexitally.sinks.text import render_counts, write_counts
from lexitally.sources.stop_words import read_stop_file, stop_words_of
from lexitally.sources.tables import read_table
from lexitally.sources.text import corpus_lines, read_text_files


def run_job(job: str, lines: DataFrame, case_sensitive: bool = False,
            stop_words: DataFrame | None = None) -> DataFrame:
    """The count table of ``job`` over ``lines`` (column ``line``)."""
    if job == "wordcount_boundary":
        return count_boundary(lines)
    if job == "wordcount_fold_line":
        return count_fold_line(lines, case_sensitive)
    if job == "wordcount_stop_words":
        return count_fold_line(lines, case_sensitive, stop_words)
    if job == "wordcount_cased":
        return count_alpha(lines, CASED)
    if job == "wordcount_fold_token":
        return count_alpha(lines, FOLD_TOKEN)
    if job == "most_used_word":
        return most_frequent(count_alpha(lines, FOLD_TOKEN))
    raise ValueError(f"unknown job {job!r}")


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="lexitally", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(FORMAT_OF_JOB))
    parser.add_argument("paths", nargs="*", help="input files, folders or globs")
    parser.add_argument("--tables", help="folder of input tables; read its text_lines")
    parser.add_argument("--corpus", action="append",
                        help="with --tables: read only this corpus (repeatable)")
    parser.add_argument("--stop-list", help="with --tables: a list of the stop_lists table")
    parser.add_argument("--output", help="new output folder; most_used_word prints its result without one")
    parser.add_argument("--case-sensitive", action="store_true",
                        help="do not lowercase lines (line-folding jobs only)")
    parser.add_argument("--stop-words", help="stop-list file, one literal entry per line")
    args = parser.parse_args(argv)
    if bool(args.paths) == bool(args.tables):
        parser.error("give either input paths or --tables")
    if (args.corpus or args.stop_list) and not args.tables:
        parser.error("--corpus and --stop-list apply with --tables only")
    if args.stop_words and args.stop_list:
        parser.error("give either --stop-words or --stop-list")
    if not args.output and args.job != "most_used_word":
        parser.error("--output is required: only most_used_word prints its result")
    if (args.stop_words or args.stop_list) and args.job != "wordcount_stop_words":
        parser.error("stop words apply to wordcount_stop_words only")
    if args.case_sensitive and args.job not in ("wordcount_fold_line", "wordcount_stop_words"):
        parser.error("--case-sensitive applies to the line-folding jobs only")
    return args


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session("lexitally")
    try:
        if args.tables:
            lines = (corpus_lines(spark, args.tables, args.corpus) if args.corpus
                     else read_table(spark, args.tables, "text_lines"))
            known = {r.corpus for r in read_table(spark, args.tables, "text_files")
                     .select("corpus").distinct().collect()}
            if unknown := sorted(set(args.corpus or ()) - known):
                raise ValueError(f"unknown corpus: {', '.join(unknown)}")
        else:
            lines = read_text_files(spark, args.paths)
        stop = (stop_words_of(spark, args.tables, args.stop_list) if args.stop_list
                else read_stop_file(spark, args.stop_words) if args.stop_words else None)
        counts = run_job(args.job, lines, args.case_sensitive, stop)
        if args.output:
            write_counts(counts, args.output, FORMAT_OF_JOB[args.job])
        else:
            for row in render_counts(counts, FORMAT_OF_JOB[args.job]).collect():  # one row at most
                print(row.line)
    except Exception as err:  # any failure is reported and gives exit status 1
        print(f"lexitally: {args.job} failed: {err}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
