"""Run one job from the command line.

    python -m matchtags JOB DATA_DIR [OUT_DIR]

Runs ``matchtags.jobs.JOB`` on the tables in DATA_DIR and writes the result
as Parquet to OUT_DIR, or prints its first rows when no OUT_DIR is given.
Written tables and checkpoints go under ``spark.checkpoint.dir``, which must
name a folder the whole cluster shares.
"""

from __future__ import annotations

import sys

from matchtags import jobs
from matchtags.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) not in (2, 3) or not hasattr(jobs, argv[0]):
        print(__doc__.strip(), file=sys.stderr)
        return 2
    spark = build_session()
    result = getattr(jobs, argv[0])(spark, argv[1])
    if len(argv) == 3:
        result.write.mode("errorifexists").parquet(argv[2])
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
