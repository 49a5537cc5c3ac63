"""Command line: calibrate one peak-area export against its concentration sheet.

    python -m peakline EXPORT.csv SHEET.csv OUTPUT_DIR [--master local[*]]

Profiles the data, picks the paired, single-intensity or basic mode, and writes
the result as CSV folders under OUTPUT_DIR (``paired/`` or ``single/``).
"""

from __future__ import annotations

import argparse

from peakline import __version__
from peakline.plans.auto import run_auto, write_calibration_csv
from peakline.session import build_session, staged_until_written
from peakline.sources.csv import (experiments_for, read_concentration_sheet_csv,
                                  read_transitions_csv)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="peakline", description=__doc__.splitlines()[0])
    parser.add_argument("export_csv")
    parser.add_argument("sheet_csv")
    parser.add_argument("output_dir")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--version", action="version", version=__version__)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    transitions = read_transitions_csv(spark, args.export_csv)
    sheet = read_concentration_sheet_csv(spark, args.sheet_csv)
    experiments = experiments_for(spark, 0, args.export_csv, args.sheet_csv)
    with staged_until_written(spark):
        run = run_auto(transitions, sheet, experiments)
        written = write_calibration_csv(run, args.output_dir).collect()
    for row in written:
        print(f"mode {row['mode']}: {row['rows_written']} rows written to {args.output_dir}")


if __name__ == "__main__":
    main()
