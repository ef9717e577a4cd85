"""Apply one operator to a corpus, and write or show its report."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rosterflow.llm import reports

JOBS = {
    name: job
    for name, job in inspect.getmembers(reports, inspect.isfunction)
    if job.__module__ == reports.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="rosterflow.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data-dir", required=True, help="folder with documents.parquet"
    )
    parser.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"rosterflow {args.job}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
