"""Line numbering of the text scan when files are cut into many splits."""

from __future__ import annotations

import os

from roadpulse.sources.text_files import scan_text_lines


def _write(path, lines, ending="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(ending.join(lines) + ending)


def test_numbers_match_a_brute_force_count_across_many_splits(spark, scratch):
    root = os.path.join(scratch, "history")
    expected = {}
    for f in range(3):
        # Lines made up for the test: varied length, blank ones, a CR before the line feed, non-ASCII text.
        lines = [f"f{f},{i}," + "x" * (i % 37) + ("\r" if i % 11 == 0 else "") for i in range(1, 700)]
        lines[5] = ""
        lines[9] = "Neigé,ｘ"
        _write(os.path.join(root, f"st-{f}.csv"), lines)
        expected.update({(f"st-{f}.csv", n + 1): line for n, line in enumerate(lines)})
    _write(os.path.join(root, "nested", "st-9.csv"), ["only line"])
    expected[("nested/st-9.csv", 1)] = "only line"
    previous = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        scanned = scan_text_lines(spark, root, root=root)
        assert scanned.rdd.getNumPartitions() > 10
        got = {(r["source_file"], r["line_no"]): r["line"] for r in scanned.collect()}
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    assert got == expected


def test_glob_and_plain_names(spark, scratch):
    root = os.path.join(scratch, "h")
    _write(os.path.join(root, "a+b c.csv"), ["l1", "l2"])
    _write(os.path.join(root, "skip.txt"), ["no"])
    got = sorted((r["source_file"], r["line_no"], r["line"]) for r in scan_text_lines(spark, root, root=root, glob="*.csv").collect())
    assert got == [("a+b c.csv", 1, "l1"), ("a+b c.csv", 2, "l2")]
