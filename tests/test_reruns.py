"""Test that an interrupted rerun leaves the output files of the last successful run unchanged."""

import pytest

from tabgrove import cli
from tabgrove.plans.passengers import exports, scoring
from tabgrove.plans.retail import features
from tabgrove.sources.tables import read_table
from tests.support import get_latest_output_path


def snapshot_files(directory):
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def inject_failure_after(monkeypatch, module, name):
    """Patch a step to raise after it completes its writes, simulating an application crash."""
    original_step = getattr(module, name)

    def run_then_fail(*args):
        original_step(*args)
        raise InterruptedError

    monkeypatch.setattr(module, name, run_then_fail)


@pytest.mark.parametrize(
    ("module", "job", "step"),
    [
        (exports, "passenger_csv_export", "csv_sink"),
        (exports, "sex_rule_submission", "check_predictions"),
        (scoring, "saved_model_scoring", "write_predictions"),
        (features, "retail_factor_levels", "write_table"),
    ],
)
def test_interrupted_rerun_preserves_job_outputs(
    spark, small_dir, tmp_path, monkeypatch, module, job, step
):
    getattr(module, job)(spark, small_dir, str(tmp_path))
    before = snapshot_files(get_latest_output_path(spark, tmp_path))
    inject_failure_after(monkeypatch, module, step)
    with pytest.raises(InterruptedError):
        getattr(module, job)(spark, small_dir, str(tmp_path))
    assert (
        len(before) > 2
        and snapshot_files(get_latest_output_path(spark, tmp_path)) == before
    )


def test_interrupted_rerun_preserves_computed_table(
    spark, small_dir, tmp_path, monkeypatch
):
    command = [
        "compute",
        "table_heads",
        "--data-dir",
        small_dir,
        "--output",
        str(tmp_path),
    ]
    cli.main(command)
    before = snapshot_files(
        get_latest_output_path(spark, tmp_path / "table_heads") / "table"
    )
    inject_failure_after(monkeypatch, cli, "write_table")
    with pytest.raises(InterruptedError):
        cli.main(command)
    assert (
        before
        and snapshot_files(
            get_latest_output_path(spark, tmp_path / "table_heads") / "table"
        )
        == before
    )
