import os
from collections import Counter

from lifeboat.plans import audits
from tests import csv_oracle
from tests.conftest import tables_dir


def test_quarantine_summary_counts_bad_records(spark):
    root = tables_dir("sf0.001")
    bad = Counter()
    for f, _, h, fs in csv_oracle.records(os.path.join(root, "manifest_csv.parquet")):
        if csv_oracle.is_bad(h, fs):
            bad["train" if "manifest_train_" in f else "test"] += 1
    got = Counter()
    for r in audits.quarantine_summary(spark, root).collect():
        got[r.file_kind] += r.records
    assert got == bad
