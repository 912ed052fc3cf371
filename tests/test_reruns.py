"""Changed input, interrupted batches, sessions without settings and exact shares."""

import os
import shutil
import subprocess
import sys
from pathlib import Path

from walletscope.functions.arithmetic import int_div
from walletscope.plans.quality import quarantine_transactions


def test_replaced_input_is_noticed(spark, data_root, tmp_path):
    for file in (data_root / "sf0.001").glob("*.parquet"):
        shutil.copyfile(file, tmp_path / file.name)
    count = lambda: quarantine_transactions(spark, str(tmp_path)).count()
    before = count()
    assert count() == before
    table = tmp_path / "fact_transaction_2019.parquet"
    shutil.copyfile(data_root / "sf0.01" / table.name, table)
    spark.catalog.clearCache()
    after = count()
    assert after != before and after == count()


def test_session_without_any_setting(tmp_path):
    code = ("from walletscope.session import build_session, fresh_work_path\n"
            "s = build_session('local[1]')\n"
            "assert s.range(3).checkpoint().count() == 3\n"
            "assert fresh_work_path(s, 'x') != fresh_work_path(s, 'x')\n")
    root = Path(__file__).resolve().parents[1]
    done = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=120,
                          env=os.environ | {"SPARK_CONF_DIR": str(tmp_path)})
    assert done.returncode == 0, done.stderr[-2000:]


def test_division_is_exact_for_large_counts(spark):
    pairs = [(20_000 * k + 7, 1_234_567_890_123) for k in range(10 ** 11, 10 ** 11 + 500)] + [(-7, 2), (7, 0)]
    frame = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in frame.select(int_div("a", "b")).collect()]
    assert got == [None if b == 0 else int(abs(a) // b) * (1 if a > 0 else -1) for a, b in pairs]
