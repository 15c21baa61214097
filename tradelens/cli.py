"""Command line: refresh the published report from workbook files.

    python -m tradelens.cli --primary '/landing/*.xlsx' --output /shared/report \\
        [--secondary '/landing/subsets/*.xlsx'] [--master local[*]]

Primary workbooks are decoded, enriched and published as a new version of
the output folder (eleven JSON layers, facts split by year, refused files
listed). Secondary workbooks are never added to the report, so nothing is
counted twice; when given, their rows that no primary row accounts for are
written beside the publication as ``secondary_extra``.
"""

from __future__ import annotations

import argparse

from tradelens.operators.quality import export_overlap_report
from tradelens.plans.publish import latest_publication, publish_layers
from tradelens.session import build_session, scratch_path
from tradelens.sources.xlsx import decode_workbooks, quarantine, read_workbook_files, workbook_rows


def _staged_rows(spark, files_glob: str):
    staged = scratch_path(spark, "decoded-workbooks")
    decode_workbooks(read_workbook_files(spark, files_glob)).write.parquet(staged)
    decoded = spark.read.parquet(staged)
    return workbook_rows(decoded), quarantine(decoded)


def refresh(spark, primary: str, output: str, secondary: str | None = None) -> dict:
    rows, refused = _staged_rows(spark, primary)
    beside = {"refused": refused}
    if secondary:
        extra_rows, extra_refused = _staged_rows(spark, secondary)
        beside |= {"secondary_extra": export_overlap_report(extra_rows, rows), "secondary_refused": extra_refused}
    manifest = {r["layer"]: r["records"] for r in publish_layers(rows, output, beside).collect()}
    current = latest_publication(spark, output)
    return {"publication": current, **manifest, **{name: spark.read.text(f"{current}/{name}").count() for name in beside}}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(description="Publish the customs report from workbook files.")
    parser.add_argument("--primary", required=True, help="glob of primary export workbooks")
    parser.add_argument("--output", required=True, help="report folder; each run adds a new version")
    parser.add_argument("--secondary", help="glob of secondary (subset) workbooks, checked but never added")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = refresh(spark, args.primary, args.output, args.secondary)
    meta = spark.read.json(f"{result['publication']}/meta").first()
    print(f"published {result['publication']}: {result['facts']} fact rows, "
          f"{result['refused']} refused workbooks")
    if meta is not None:
        print(f"total FOB USD {meta['total_fob_usd']:,.2f}; lines {meta['total_ops']}; "
              f"countries {meta['n_paises']}; importers {meta['n_importadores']}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
