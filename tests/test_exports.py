"""Per-export jobs on made-up customer exports."""

import datetime as dt

from plumbline.plans.exports import export_key_conflicts, export_load_check

ROWS_SCHEMA = (
    "source_key string, source_version string, row_index long, customer_id long, email string, "
    "country string, credit_limit double"
)
LIST_SCHEMA = "version_id string, bucket string, object_key string, size long, last_modified timestamp"


def write_zone(spark, root, rows, listing):
    spark.createDataFrame(rows, ROWS_SCHEMA).write.parquet(f"{root}/customer_rows.parquet")
    spark.createDataFrame(listing, LIST_SCHEMA).write.parquet(f"{root}/inbox_objects.parquet")


def test_conflicts_only_between_versions_of_the_same_day(spark, tmp_dir):
    day1, day2 = dt.datetime(2026, 5, 1, 8), dt.datetime(2026, 5, 2, 8)
    listing = [("v1", "b", "exports/a.csv", 1, day1), ("v2", "b", "exports/b.csv", 1, day1), ("v3", "b", "exports/c.csv", 1, day2)]
    rows = [
        ("exports/a.csv", "v1", 1, 7, "Ann@x.example ", "de", 100.0),
        ("exports/b.csv", "v2", 1, 7, "ann@x.example", "DE", 250.0),  # same day: credit limit differs
        ("exports/c.csv", "v3", 1, 7, "new@x.example", "FR", 100.0),  # next day: a change, not a conflict
        ("exports/a.csv", "v1", 2, 8, None, "NL", None),
        ("exports/b.csv", "v2", 2, 8, "b@x.example", "NL", 5.0),
    ]
    write_zone(spark, tmp_dir, rows, listing)
    got = [(r["customer_id"], str(r["day"]), r["versions"], r["conflicting"]) for r in export_key_conflicts(spark, tmp_dir).collect()]
    assert got == [(7, "2026-05-01", 2, "credit_limit")]


def test_load_check_counts_missing_and_repeated_positions(spark, tmp_dir):
    rows = [("k", "v", i, i, None, None, None) for i in (1, 2, 2, 5)]
    write_zone(spark, tmp_dir, rows, [("v", "b", "k", 1, dt.datetime(2026, 5, 1))])
    (r,) = export_load_check(spark, tmp_dir).collect()
    assert (r["rows"], r["distinct_indices"], r["max_index"], r["missing_indices"], r["repeated_rows"], r["exact_repeats"]) == (4, 3, 5, 2, 1, 1)
